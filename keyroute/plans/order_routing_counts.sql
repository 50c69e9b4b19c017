-- Orders per endpoint id with products and endpoints from their final snapshots.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL),
ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL)
SELECT es.value.endpoint_id AS endpoint_id, min(es.value.endpoint_url) AS endpoint_url, count(*) AS orders
FROM order_log o JOIN ps ON o.key = ps.key JOIN es ON ps.value.product_id = es.key
WHERE o.value IS NOT NULL GROUP BY 1
