-- Product table after applying each UTC day's last change per key in date order (effective time within the day).
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp", CAST("timestamp" AS DATE) AS d
  FROM product_log WHERE key IS NOT NULL
), e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY key, "partition", d ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY d DESC, eff DESC, "partition" DESC, "offset" DESC) AS rn FROM e
)
SELECT key, value.product_id AS product_id, value.name AS name, value.price AS price, "offset"
FROM r WHERE rn = 1 AND value IS NOT NULL
