-- Validity interval of each product version: from its effective time to the next change's effective time.
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL
), e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c
), n AS (
  SELECT *, lead(eff) OVER (PARTITION BY key ORDER BY eff, "partition", "offset") AS next_eff FROM e
)
SELECT key, "partition", "offset", value.product_id AS product_id, value.name AS name,
       value.price AS price, eff AS valid_from, next_eff AS valid_to
FROM n WHERE value IS NOT NULL
