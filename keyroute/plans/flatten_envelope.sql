-- Envelopes of every enriched record (endpoint null when unrouted), flattened.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL)
SELECT l.value.order_id AS message_id, es.value.endpoint_id AS endpoint_id, es.value.endpoint_url AS endpoint_url,
       es.value.http_method AS http_method, l.value.order_id AS order_id, l.value.price AS price,
       l.value.product_id AS product_id, l.value.product_name AS product_name, l.value.product_price AS product_price,
       l."partition" AS source_partition, l."offset" AS source_offset
FROM enriched_log l LEFT JOIN es ON l.value.product_id = es.key WHERE l.value IS NOT NULL
