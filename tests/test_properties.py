"""Jobs without a single SQL statement: merges, estimates and JSON exports."""

import json
import struct

import pytest
from pyspark.sql import functions as F

from keyroute.plans import offsets, routing


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r["endpoint_id"]: r for r in routing.approx_distinct_messages_per_endpoint(spark, base).collect()}
    exact = {r["endpoint_id"]: r for r in routing.routed_snapshot(spark, base)
             .groupBy(F.col("endpoint.endpoint_id").alias("endpoint_id"))
             .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("value.order_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        assert r["messages"] == exact[k]["messages"]
        assert abs(r["distinct_estimate"] - exact[k]["d"]) <= 0.05 * exact[k]["d"]


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_heavy_products_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    m = (spark.read.parquet(f"{base}/enriched_log.parquet")
         .filter(F.col("value").isNotNull() & F.col("value.product_id").isNotNull()))
    n = m.count()
    true = {r[0]: r[1] for r in m.groupBy("value.product_id").count().collect()}
    got = {r["product_id"]: r for r in routing.approx_heavy_products(spark, base).collect()}
    for pid, c in true.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r["est_records"] - true[pid]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["est_records"] / n)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_lateness_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    late = {}
    for r in offsets.late_records(spark, base).collect():
        late.setdefault(r["partition"], []).append(r["lateness_ms"])
    got = {r["partition"]: r for r in offsets.approx_lateness_quantiles(spark, base).collect()}
    assert got.keys() == late.keys()
    for p, values in late.items():
        values.sort()
        n = len(values)
        assert got[p]["late_records"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = got[p][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _f32(x):
    return None if x is None else struct.unpack("<f", struct.pack("<f", x))[0]


def test_console_sink_json(spark, odd, workdir):
    out = routing.console_sink(spark, odd, out_dir=workdir).collect()
    src = spark.read.parquet(f"{odd}/enriched_log.parquet").filter("value IS NOT NULL").collect()
    assert len(out) == len(src)
    expected = sorted((r["partition"], r["offset"], r["key"], tuple(r["value"])) for r in src)
    got = []
    for r in out:
        d = json.loads(r["value_json"])
        assert list(d) == ["order_id", "price", "product_id", "product_name", "product_price"]
        got.append((r["partition"], r["offset"], r["key"],
                    (d["order_id"], _f32(d["price"]), d["product_id"], d["product_name"], _f32(d["product_price"]))))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_routed_json_export(spark, odd, workdir):
    out = routing.routed_json_export(spark, odd, out_dir=workdir).collect()
    env = routing.build_envelope(spark, odd).collect()
    expected = sorted(((r["source_partition"], r["source_offset"], r["key"], r["messageId"],
                        tuple(r["endpoint"]), tuple(r["payload"])) for r in env), key=repr)
    got = []
    for r in out:
        d = json.loads(r["json"])
        p = d["payload"]
        got.append((r["source_partition"], r["source_offset"], r["key"], d["messageId"],
                    tuple(d["endpoint"].values()),
                    (p["order_id"], _f32(p["price"]), p["product_id"], p["product_name"], _f32(p["product_price"]))))
    assert sorted(got, key=repr) == expected


def test_peek_trace_records_stage_totals(spark, odd):
    from pyspark.sql import Observation
    obs = Observation("totals")
    df = routing.peek_trace(spark, odd, observation=obs)
    counted = {r["stage"]: r["count"] for r in df.groupBy("stage").count().collect()}
    assert obs.get == {s: counted.get(s, 0) for s in routing.TRACE_STAGES}


def test_resume_enrich_commits_after_output(spark, sf_mid, workdir):
    from keyroute.plans import enrichment
    out = enrichment.resume_enrich(spark, sf_mid, out_dir=workdir)
    assert out.count() > 0
    commits = {r["partition"]: r["committed_offset"] for r in spark.read.parquet(f"{workdir}/commits").collect()}
    pending = offsets.pending_records(spark.read.parquet(f"{sf_mid}/order_log.parquet"),
                                      offsets.current_commits(spark.read.parquet(f"{sf_mid}/committed_offsets.parquet")),
                                      "order-enricher")
    expected = {r[0]: r[1] + 1 for r in pending.groupBy("partition").agg(F.max("offset")).collect()}
    assert commits == expected
