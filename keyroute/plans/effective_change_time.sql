-- Effective time of each product change: running max of timestamp per key and partition in offset order.
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL
)
SELECT key, "partition", "offset", "timestamp",
       max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_time,
       value IS NULL AS is_delete
FROM c
