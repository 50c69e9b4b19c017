"""Streaming jobs equal their batch counterparts, also when the input arrives in
time-ordered pieces across a restart."""

import os
import time
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyroute.operators.changelog import keyed, with_effective_time
from keyroute.plans import enrichment, ingest, routing
from keyroute.sources.tables import read_table
from keyroute.streaming import jobs
from keyroute.streaming.seen_offsets import merged
from tests.compare import spark_rows


def rows(df, cols=None):
    return Counter(spark_rows(df.select(*(cols or df.columns)))[1])


def test_join_live_equals_asof(spark, sf_mid, workdir):
    s = jobs.join_live(spark, sf_mid, work_dir=workdir)
    b = enrichment.join_asof(spark, sf_mid).drop("product_offset")
    assert rows(s) == rows(b)


def test_live_join_keeps_one_state_row_per_key(spark, sf_small, workdir):
    jobs.join_live(spark, sf_small, work_dir=workdir)
    state = spark.read.format("statestore").load(f"{workdir}/joined_checkpoint").select("key.*")
    changes, orders = (keyed(read_table(spark, sf_small, name)) for name in ("product_log", "order_log"))
    keys = changes.select("key").union(orders.filter("value IS NOT NULL").select("key")).distinct()
    assert rows(state.filter("key IS NOT NULL").select("key")) == rows(keys)


def test_enrich_stream_equals_asof(spark, odd, workdir):
    s = jobs.enrich_stream(spark, odd, work_dir=workdir)
    e = enrichment.join_asof(spark, odd).drop("product_offset")
    orders = read_table(spark, odd, "order_log").select(F.col("partition").alias("order_partition"),
                                                      F.col("offset").alias("order_offset"), "timestamp").distinct()
    assert rows(s) == rows(e.join(orders, ["order_partition", "order_offset"]), s.columns)


def test_route_stream_counts_equal_batch_routing(spark, sf_mid, workdir):
    s = jobs.route_stream(spark, sf_mid, work_dir=workdir)
    routed = routing.route_messages(spark, sf_mid)
    b = routed.groupBy("endpoint_id").agg(F.min("endpoint_url").alias("endpoint_url"),
                                          F.count(F.lit(1)).alias("processed_total"))
    assert rows(s) == rows(b, s.columns)


def test_windowed_counts_equal_batch(spark, odd, workdir):
    s = jobs.windowed_endpoint_counts(spark, odd, work_dir=workdir)
    routed = routing.route_messages(spark, odd)
    b = (routed.groupBy("endpoint_id", F.date_trunc("hour", "timestamp").alias("window_start"))
         .agg(F.count(F.lit(1)).alias("messages")))
    assert rows(s) == rows(b, s.columns)


def _write_pieces(spark, src, landing, pieces):
    """Split the order and product logs into time-ordered files: changes by
    effective time, orders by timestamp, in ``pieces`` equal time ranges."""
    changes = with_effective_time(keyed(read_table(spark, src, "product_log")))
    orders = read_table(spark, src, "order_log")
    lo, hi = orders.agg(F.min("timestamp"), F.max("timestamp")).first()
    lo2, hi2 = changes.agg(F.min("effective_time"), F.max("effective_time")).first()
    lo, hi = min(lo, lo2), max(hi, hi2)
    step = (hi - lo) / pieces
    bounds = [lo + step * i for i in range(pieces)] + [hi + (hi - lo)]
    out = []
    for i in range(pieces):
        piece = []
        for name, df, t in (("product_log", changes.drop("effective_time"), changes["effective_time"]),
                            ("order_log", orders, orders["timestamp"])):
            part = df.filter((t >= bounds[i]) & (t < bounds[i + 1]))
            piece.append((name, part))
        out.append(piece)
    return out


class Stopped(Exception):
    pass


def test_streams_do_not_depend_on_the_cut_or_a_stop(spark, sf_small, workdir, monkeypatch):
    """Files that are not in time order, one a batch, and a stop after the second batch of messages."""
    for name in ("order_log", "product_log", "enriched_log", "endpoint_log"):
        table = read_table(spark, sf_small, name)
        for i in range(3):
            table.filter(F.pmod(F.hash("offset"), F.lit(3)) == i).coalesce(1).write.parquet(f"{workdir}/in/{name}-{i}.parquet")
    joined = rows(enrichment.join_asof(spark, sf_small).drop("product_offset"))
    routed = routing.route_messages(spark, sf_small).groupBy("endpoint_id").agg(
        F.min("endpoint_url").alias("endpoint_url"), F.count(F.lit(1)).alias("processed_total"))
    write = jobs.batch_writer

    def stops(out):
        def put(df, batch_id):
            if batch_id == 2 and out.endswith(("joined", "routed")):
                raise Stopped
            write(out)(df, batch_id)
        return put

    for job, expected in ((jobs.join_live, joined), (jobs.route_stream, rows(routed))):
        work = f"{workdir}/{job.__name__}"
        monkeypatch.setattr(jobs, "batch_writer", stops)
        with pytest.raises(StreamingQueryException):
            job(spark, f"{workdir}/in", work_dir=work, max_files_per_trigger=1)
        monkeypatch.setattr(jobs, "batch_writer", write)
        found = job(spark, f"{workdir}/in", work_dir=work, max_files_per_trigger=1)
        if job is jobs.route_stream:
            found = found.select(routed.columns)
        assert rows(found) == expected


def test_orders_wait_for_changes_that_arrive_one_run_later(spark, sf_small, workdir):
    """All orders arrive first and half of the product changes after them, with a new state restored in between."""
    changes = read_table(spark, sf_small, "product_log")
    late = F.pmod(F.hash("offset"), F.lit(2)) == 1
    read_table(spark, sf_small, "order_log").write.parquet(f"{workdir}/in/order_log-0.parquet")
    changes.filter(~late).write.parquet(f"{workdir}/in/product_log-0.parquet")
    assert jobs.join_live(spark, f"{workdir}/in", work_dir=f"{workdir}/job", wait=timedelta(seconds=1)).count() == 0
    time.sleep(1)
    changes.filter(late).write.parquet(f"{workdir}/in/product_log-1.parquet")
    # A key is released when its wait is over, also if no change of its own has arrived.
    found = jobs.join_live(spark, f"{workdir}/in", work_dir=f"{workdir}/job", wait=timedelta(seconds=1))
    assert rows(found) == rows(enrichment.join_asof(spark, sf_small).drop("product_offset"))


def test_seen_offsets_are_kept_as_ranges():
    assert merged([(0, 5), (9, 10)], {5, 6, 8, 20}) == [(0, 7), (8, 10), (20, 21)]
    assert merged([], []) == []


def test_files_with_old_dates_are_read(spark, sf_small, workdir):
    lines = read_table(spark, sf_small, "order_files")
    half = F.pmod(F.hash("file_name"), F.lit(2))
    for i in range(2):
        lines.filter(half == i).coalesce(1).write.parquet(f"{workdir}/in/order_files-{i}.parquet")
        if i:
            for name in os.listdir(f"{workdir}/in/order_files-1.parquet"):
                os.utime(f"{workdir}/in/order_files-1.parquet/{name}", (time.time() - 30 * 86400,) * 2)
        found = jobs.ingest_orders_stream(spark, f"{workdir}/in", work_dir=f"{workdir}/job")
    assert rows(found) == rows(ingest.ingest_orders(spark, sf_small))


def test_ingest_stream_equals_batch(spark, sf_mid, workdir):
    s = jobs.ingest_orders_stream(spark, sf_mid, work_dir=workdir)
    assert rows(s) == rows(ingest.ingest_orders(spark, sf_mid))
