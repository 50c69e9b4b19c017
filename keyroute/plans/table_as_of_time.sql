-- Product table as of 2026-03-08 12:00 UTC: changes with effective time at or before that moment, last one per key.
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL
), e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) AS rn
  FROM e WHERE eff <= TIMESTAMPTZ '2026-03-08 12:00:00+00'
)
SELECT key, value.product_id AS product_id, value.name AS name, value.price AS price, "offset", "timestamp"
FROM r WHERE rn = 1 AND value IS NOT NULL
