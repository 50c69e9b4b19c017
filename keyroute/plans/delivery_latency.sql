-- Exact percentiles of the time from an order to its message, and of the two stages between.
WITH o AS (SELECT DISTINCT "partition", "offset", "timestamp" AS t FROM order_log),
m AS (SELECT DISTINCT * FROM routed_log),
d AS (SELECT m.endpoint_id, o."partition" IS NOT NULL AS found, epoch_us(m."timestamp") - epoch_us(o.t) AS total,
             epoch_us(m.enriched_at) - epoch_us(o.t) AS enrich,
             CASE WHEN o."partition" IS NOT NULL THEN epoch_us(m."timestamp") - epoch_us(m.enriched_at) END AS route
      FROM m LEFT JOIN o ON m.order_partition = o."partition" AND m.order_offset = o."offset")
SELECT endpoint_id, count(*) AS messages, count(*) FILTER (found) AS timed,
       quantile_disc(total, 0.5) AS total_p50_us, quantile_disc(total, 0.95) AS total_p95_us,
       quantile_disc(total, 0.99) AS total_p99_us, max(total) AS total_max_us,
       quantile_disc(enrich, 0.5) AS enrich_p50_us, quantile_disc(enrich, 0.95) AS enrich_p95_us,
       quantile_disc(route, 0.5) AS route_p50_us, quantile_disc(route, 0.95) AS route_p95_us
FROM d GROUP BY 1
