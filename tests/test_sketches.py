"""Estimates from stored sketches against exact counts."""

import datetime as dt
from collections import Counter, defaultdict

from keyroute.plans import routing
from keyroute.sources.tables import read_table


def test_weekly_overlap_is_close_to_exact_counts(spark, sf_mid, workdir):
    endpoint = {r.key: r.endpoint_id for r in routing._endpoints(spark, sf_mid).select("key", "value.endpoint_id").collect()}
    messages, orders = Counter(), defaultdict(set)
    for r in read_table(spark, sf_mid, "enriched_log").collect():
        if r.value is not None and r.value.order_id is not None and endpoint.get(r.value.product_id) is not None:
            day = r.timestamp.date()
            group = day - dt.timedelta(days=day.weekday()), endpoint[r.value.product_id]
            messages[group] += 1
            orders[group].add(r.value.order_id)
    totals = Counter()
    for (_, own), n in messages.items():
        totals[own] += n
    busiest = min(totals, key=lambda e: (-totals[e], e))
    rows = routing.endpoint_overlap_weekly(spark, sf_mid, out_dir=workdir).collect()
    assert {(r.week_start, r.endpoint_id): r.messages for r in rows} == messages
    for r in rows:
        own, top = orders[r.week_start, r.endpoint_id], orders[r.week_start, busiest]
        assert abs(r.orders_estimate - len(own)) <= 0.05 * len(own)
        assert abs(r.shared_estimate - len(own & top)) <= 0.05 * len(own & top) + 0.002 * len(own | top)
    assert spark.read.parquet(f"{workdir}/daily").count() > len(rows)


def test_heavy_products_with_more_ids_than_counters(spark, workdir):
    """One id has a fifth of the rows, another one in a hundred and ten; all others appear once."""
    (spark.range(400_000).selectExpr("int(if(id % 5 = 0, -1, if(id % 110 = 1, -2, id))) AS product_id")
     .selectExpr("struct(product_id) AS value").write.parquet(f"{workdir}/enriched_log.parquet"))
    found, = routing.approx_heavy_products(spark, workdir).collect()
    assert found.product_id == -1 and 80_000 <= found.est_records <= 80_000 + 0.001 * 400_000
