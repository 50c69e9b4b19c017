-- Keys added, removed or changed in the product table between 2026-03-05 and 2026-03-12 (UTC midnight).
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL
), e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c
), t1 AS (
  SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn
                          FROM e WHERE eff <= TIMESTAMPTZ '2026-03-05 00:00:00+00') WHERE rn = 1 AND value IS NOT NULL
), t2 AS (
  SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn
                          FROM e WHERE eff <= TIMESTAMPTZ '2026-03-12 00:00:00+00') WHERE rn = 1 AND value IS NOT NULL
)
SELECT coalesce(t1.key, t2.key) AS key,
       CASE WHEN t1.key IS NULL THEN 'added' WHEN t2.key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       t1.value.product_id AS old_product_id, t1.value.name AS old_name, t1.value.price AS old_price,
       t2.value.product_id AS new_product_id, t2.value.name AS new_name, t2.value.price AS new_price
FROM t1 FULL OUTER JOIN t2 ON t1.key = t2.key
WHERE t1.key IS NULL OR t2.key IS NULL
   OR t1.value.product_id IS DISTINCT FROM t2.value.product_id
   OR t1.value.name IS DISTINCT FROM t2.value.name
   OR t1.value.price IS DISTINCT FROM t2.value.price
