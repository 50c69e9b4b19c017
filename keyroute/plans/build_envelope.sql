-- Destination envelopes of routed enriched orders.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL),
m AS (SELECT value.product_id AS key, value, "partition", "offset", "timestamp" FROM enriched_log WHERE value IS NOT NULL AND value.product_id IS NOT NULL)
SELECT m.key, m.value.order_id AS messageId, es.value AS endpoint, m.value AS payload,
       m."partition" AS source_partition, m."offset" AS source_offset
FROM m JOIN es ON m.key = es.key
