"""Hand-built rows for the join and fold semantics, including odd rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from keyroute.operators import asof
from keyroute.operators.asof import asof_join, asof_lookup
from keyroute.operators.changelog import fold_latest, snapshot, with_effective_time
from keyroute.operators.enrich import enrich, enrich_asof, messages, route
from keyroute.operators.shares import carried_in, find_cuts, with_share
from keyroute.plans import deliveries
from keyroute.plans import enrichment as enrichment_jobs
from keyroute.streaming import jobs

ORDER = "key int, value struct<order_id:int,price:float,product_id:int>, topic string, partition int, offset bigint, timestamp timestamp"
PRODUCT = "key int, value struct<product_id:int,name:string,price:float>, topic string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def order(k, oid, ts, off, part=0, pid=None):
    return (k, (oid, 1.5, pid if pid is not None else k), "orders", part, off, t(ts))


def product(k, name, ts, off, part=0, pid=None):
    return (k, None if name is None else (pid if pid is not None else k, name, 9.0), "products", part, off, t(ts))


# One key in time order: order, A, order, order, B, order, delete, order, C, order (made-up rows).
SEQUENCE_ORDERS = [order(1, 1, 1, 0), order(1, 3, 3, 1), order(1, 4, 4, 2), order(1, 6, 6, 3),
                   order(1, 8, 8, 4), order(1, 10, 10, 5)]
SEQUENCE_PRODUCTS = [product(1, "A", 2, 0), product(1, "B", 5, 1), product(1, None, 7, 2), product(1, "C", 9, 3)]
EXPECTED = {3: "A", 4: "A", 6: "B", 10: "C"}


def names(df):
    return {r["value"]["order_id"]: r["value"]["product_name"] for r in df.collect()}


def test_asof_sequence(spark):
    o = spark.createDataFrame(SEQUENCE_ORDERS, ORDER)
    p = with_effective_time(spark.createDataFrame(SEQUENCE_PRODUCTS, PRODUCT))
    assert names(enrich_asof(o, p)) == EXPECTED


def test_snapshot_matches_every_order_to_final_version(spark):
    o = spark.createDataFrame(SEQUENCE_ORDERS, ORDER)
    p = snapshot(spark.createDataFrame(SEQUENCE_PRODUCTS, PRODUCT))
    assert names(enrich(o, p)) == {i: "C" for i in (1, 3, 4, 6, 8, 10)}


def test_live_sequence_across_restart(spark, workdir):
    landing = os.path.join(workdir, "landing")
    work = os.path.join(workdir, "work")
    first = [r for r in SEQUENCE_ORDERS if r[5] <= t(3)], [r for r in SEQUENCE_PRODUCTS if r[5] <= t(3)]
    second = [r for r in SEQUENCE_ORDERS if r[5] > t(3)], [r for r in SEQUENCE_PRODUCTS if r[5] > t(3)]
    for i, (orders, products) in enumerate([first, second]):
        spark.createDataFrame(orders, ORDER).coalesce(1).write.parquet(f"{landing}/order_log-{i}.parquet")
        spark.createDataFrame(products, PRODUCT).coalesce(1).write.parquet(f"{landing}/product_log-{i}.parquet")
        jobs.join_live(spark, landing, work_dir=work)
    out = jobs.join_live(spark, landing, work_dir=work)
    assert {r["order_id"]: r["product_name"] for r in out.collect()} == EXPECTED


def test_join_is_on_record_key_not_payload(spark):
    o = spark.createDataFrame([order(1, 1, 5, 0, pid=2)], ORDER)
    p = snapshot(spark.createDataFrame([product(1, "one", 1, 0), product(2, "two", 1, 1)], PRODUCT))
    assert names(enrich(o, p)) == {1: "one"}


def test_change_at_same_time_precedes_order(spark):
    o = spark.createDataFrame([order(1, 1, 5, 0)], ORDER)
    p = with_effective_time(spark.createDataFrame([product(1, "same", 5, 0)], PRODUCT))
    assert names(enrich_asof(o, p)) == {1: "same"}


def test_nulls_duplicates_and_late_changes(spark):
    rows = [order(None, 1, 5, 0), (1, None, "orders", 0, 1, t(5)), order(1, 2, 20, 2), order(1, 2, 20, 2),
            order(1, 3, 20, 3)]
    o = spark.createDataFrame(rows, ORDER)
    changes = [product(None, "nokey", 1, 0), product(1, "early", 1, 1), product(1, "late", 0, 2),
               product(1, "late", 0, 2)]
    p = spark.createDataFrame(changes, PRODUCT)
    out = enrich_asof(o, with_effective_time(p)).collect()
    # null key and null value give nothing; the copy of offset 2 is a repeat and counts twice
    assert sorted(r["value"]["order_id"] for r in out) == [2, 2, 3]
    # the late change (timestamp before its predecessor) still wins: its effective time is the running max
    assert {r["value"]["product_name"] for r in out} == {"late"}
    assert fold_latest(p).filter("key = 1").first()["value"]["name"] == "late"


def test_two_keys_one_endpoint_share_a_counter_and_unrouted_product(spark):
    enriched = spark.createDataFrame(
        [(k, (k, 1.0, pid, "n", 2.0), "e", 0, k, t(k)) for k, pid in ((1, 10), (2, 11), (3, 12), (4, 10))],
        "key int, value struct<order_id:int,price:float,product_id:int,product_name:string,product_price:float>, "
        "topic string, partition int, offset bigint, timestamp timestamp")
    ep = spark.createDataFrame([(10, ("ep", "u1", "POST"), "x", 0, 0, t(0)), (11, ("ep", "u0", "PUT"), "x", 0, 1, t(0))],
                               "key int, value struct<endpoint_id:string,endpoint_url:string,http_method:string>, "
                               "topic string, partition int, offset bigint, timestamp timestamp")
    r = route(messages(enriched), snapshot(ep))
    counts = r.groupBy("endpoint.endpoint_id").agg(F.count(F.lit(1)).alias("n"), F.min("endpoint.endpoint_url").alias("u")).collect()
    assert [(c[0], c["n"], c["u"]) for c in counts] == [("ep", 3, "u0")]


def test_empty_input_keeps_schema(spark):
    o = spark.createDataFrame([], ORDER)
    p = with_effective_time(spark.createDataFrame([], PRODUCT))
    out = enrich_asof(o, p)
    assert out.count() == 0 and "value" in out.columns


def _final_plan(df):
    """The plan that ran, once the rows of ``df`` were collected."""
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def test_effective_time_goes_on_from_block_to_block(spark):
    """Made-up changes: times run backwards, and keys, partitions and times may be null."""
    changes = [product(1, "a", 5, 0), product(1, "b", 2, 3), product(1, None, 3, 4), product(1, "c", 1, 9),
               product(2, "d", 4, 7), product(None, "e", 6, 0), product(None, "f", 1, 5), product(3, "g", 8, 1, part=None),
               product(3, "h", 2, 6, part=None), (4, None, "products", 0, 8, None)]
    found = with_effective_time(spark.createDataFrame(changes, PRODUCT), block_size=3).collect()
    # blocks of a null key or partition stay apart
    assert {(r["key"], r["offset"]): r["effective_time"] for r in found} == {
        (1, 0): t(5), (1, 3): t(5), (1, 4): t(5), (1, 9): t(5), (2, 7): t(4), (None, 0): t(6), (None, 5): t(1),
        (3, 1): t(8), (3, 6): t(2), (4, 8): None}


def test_changes_of_one_block_are_not_joined(spark):
    changes = with_effective_time(spark.createDataFrame(SEQUENCE_PRODUCTS, PRODUCT))
    assert len(changes.collect()) == len(SEQUENCE_PRODUCTS)
    assert "Join" not in _final_plan(changes)


def test_asof_in_shares_equals_asof_by_whole_keys(spark, sf_small):
    o = spark.read.parquet(f"{sf_small}/order_log.parquet").filter("key IS NOT NULL AND value IS NOT NULL")
    p = with_effective_time(spark.read.parquet(f"{sf_small}/product_log.parquet").filter("key IS NOT NULL"))
    cuts = find_cuts(o, "key", "timestamp", rows_per_share=20)
    assert cuts is not None and cuts.count() > 1
    shared = asof_join(o, p, cuts=cuts).select("partition", "offset", "match.offset").collect()
    plain = asof_join(o, p, cuts=None).select("partition", "offset", "match.offset").collect()
    assert sorted(shared) == sorted(plain)


def test_a_hot_key_is_dealt_out_in_equal_shares(spark):
    """One key has a third of all orders and a third of all changes; none of its changes is copied."""
    at = "timestamp'2026-03-02' + make_interval(0, 0, 0, 0, 0, 0, {} * id) AS timestamp"
    orders = spark.range(30_000).selectExpr("int(if(id % 3 = 0, 1, 2 + id % 900)) AS key", "id", at.format(1))
    changes = spark.range(15_000).selectExpr(
        "int(if(id % 3 = 0, 1, 2 + id % 900)) AS key", "int(id) AS value", "0 AS partition", "id AS offset", at.format(2))
    looked = asof_lookup(orders, changes.withColumn("effective_time", F.col("timestamp")), rows_per_share=1000)
    hot = [r for r in looked.collect() if r["key"] == 1]
    assert len(hot) == 10_000 and all(r.match.value == r.id // 6 * 3 for r in hot)
    cuts = find_cuts(orders.select("key", "timestamp").union(changes.select("key", "timestamp")), "key", "timestamp", 1000)
    changes = with_share(changes, cuts, "key", "timestamp")
    both = with_share(orders, cuts, "key", "timestamp").select("key", "_share").union(changes.select("key", "_share"))
    shares = [r["count"] for r in both.filter("key = 1").groupBy("_share").count().collect()]
    assert len(shares) == 15 and max(shares) < 1.1 * min(shares)
    assert carried_in(changes, cuts, ["timestamp"], ["value"]).filter("key = 1").count() == 14


def test_joins_by_key_do_not_send_a_hot_key_to_one_task(spark, workdir, monkeypatch):
    monkeypatch.setitem(enrichment_jobs.asof_lookup.__kwdefaults__, "rows_per_share", 2000)
    rows = spark.range(60_000).selectExpr("int(if(id % 3 = 0, 1, 2 + id % 900)) AS k", "id")
    rows.selectExpr("k AS key", "struct(int(id) AS order_id, float(1) AS price, k AS product_id) AS value", "'orders' AS topic",
                    "0 AS partition", "id AS offset", "timestamp'2026-03-02' + make_interval(0, 0, 0, 0, 0, 0, id) AS timestamp") \
        .repartition(8).write.parquet(f"{workdir}/order_log.parquet")
    products = [product(k, "late", 600, k) for k in range(1, 800)]
    spark.createDataFrame(products, PRODUCT).write.parquet(f"{workdir}/product_log.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        diff = enrichment_jobs.snapshot_asof_diff(spark, workdir)
        assert diff.collect()
        assert "skew=true" in diff._jdf.queryExecution().executedPlan().toString()
        misses = enrichment_jobs.enrich_misses(spark, workdir)
        plan = misses._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftOuter") < plan.index("count(1)")  # the join reads counts, not orders
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


ENDPOINT = "key int, value struct<endpoint_id:string,endpoint_url:string,http_method:string>, topic string, partition int, offset bigint, timestamp timestamp"


def _missed_orders(spark, folder):
    """Made-up logs: each order is recovered for another reason, or not at all, and the first comes twice."""
    orders = [order(1, 10, 1, 0), order(1, 10, 1, 0), order(2, 20, 3, 1), order(3, 30, 3, 2), order(4, 40, 9, 3),
              order(5, 50, 1, 4), order(None, 60, 1, 5, pid=1), (1, None, "orders", 0, 6, t(1))]
    lost = (2, (None, "b", 9.0), "products", 0, 1, t(2))  # a product without an id, until it gets one
    products = [product(1, "a", 5, 0), lost, product(2, "b", 6, 2), product(3, "c", 1, 3), product(4, "d", 1, 4),
                product(None, "e", 1, 5, pid=1)]
    endpoints = [(k, (f"e{k}", "u", "POST"), "endpoints", 0, k, t(4)) for k in (1, 2, 3, 4)]
    for name, rows, schema in (("order", orders, ORDER), ("product", products, PRODUCT), ("endpoint", endpoints, ENDPOINT)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}_log.parquet")


def test_missed_orders_name_the_step_that_failed(spark, workdir):
    _missed_orders(spark, workdir)
    found = deliveries.recover_missed_orders(spark, workdir).collect()
    assert sorted((r["message_id"], r["failed_step"], r["key"], r["endpoint_id"]) for r in found) == [
        (10, "product", 1, "e1"), (20, "endpoint", 2, "e2"), (30, "endpoint", 3, "e3")]


def test_hot_keys_of_missed_orders_are_found_without_removing_copies(spark, workdir, monkeypatch):
    _missed_orders(spark, workdir)
    counted = []
    for module in (asof, deliveries):
        monkeypatch.setattr(module, "find_cuts", lambda rows, *how: counted.append(rows), raising=False)
    deliveries.recover_missed_orders(spark, workdir)
    assert "Aggregate" not in counted[0]._jdf.queryExecution().optimizedPlan().toString()
