"""Restarts that add nothing twice, caller's functions, and rows that only differ in nulls or line ends."""

import pytest
from pyspark.sql import functions as F

from keyroute.plans import enrichment, offsets
from keyroute.sources.order_files import parse_lines


def test_second_resume_adds_nothing(spark, sf_small, workdir):
    first = enrichment.resume_enrich(spark, sf_small, out_dir=workdir).count()
    assert first > 0
    assert enrichment.resume_enrich(spark, sf_small, out_dir=workdir).count() == first


def test_resume_reads_the_log_for_pending_orders_once(spark, sf_small, workdir, monkeypatch):
    used, enrich_asof = [], enrichment.enrich_asof
    monkeypatch.setattr(enrichment, "enrich_asof", lambda orders, changes: used.append(orders) or enrich_asof(orders, changes))
    enrichment.resume_enrich(spark, sf_small, out_dir=workdir)
    assert not any("order_log" in path for path in used[0].inputFiles())


def test_custom_joiner_uses_the_given_functions(spark, sf_small):
    seen = []

    def tap(stage, rows):
        seen.append(stage)
        return rows.filter("offset % 2 = 0")

    rows = enrichment.custom_joiner(
        spark, sf_small, joiner=lambda order, product: F.struct((product["product_id"] + 0).alias("own_id")),
        mapper=lambda value: value["own_id"], tap=tap)
    assert seen == ["enriched", "routed"] and "own_id" in rows.columns
    found = rows.collect()
    assert found and all(r.key == r.own_id and r.order_offset % 2 == 0 for r in found)


def test_only_one_carriage_return_is_dropped(spark):
    # Deliberately damaged lines.
    lines = [("f", 2, "1,2,3\r"), ("f", 3, "1,2,3\r\r"), ("f", 4, "1,2.5\r,3"), ("f", 5, "1,2,3\n")]
    parsed = parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert [r.kind for r in parsed.orderBy("line_no").collect()] == ["valid", *["quarantined"] * 3]


def test_copies_that_differ_only_in_nulls_conflict(spark, sf_small, workdir):
    for name in ("product_log", "endpoint_log", "enriched_log", "wire_log"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    schema = spark.read.parquet(f"{sf_small}/order_log.parquet").schema
    values = {0: [(5, None, None), (None, None, 5)], 1: [None, (None, None, None)], 2: [(5, None, 1)] * 2}
    rows = [(1, v, "t", 0, offset, None) for offset, copies in values.items() for v in copies]
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/order_log.parquet")
    assert [r.conflicting for r in offsets.offset_gaps(spark, workdir).collect()] == [2]
