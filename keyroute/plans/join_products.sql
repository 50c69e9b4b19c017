-- Orders joined on their record key to the final product snapshot.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL)
SELECT o.key, o.value.order_id AS order_id, o.value.price AS price, ps.value.product_id AS product_id,
       ps.value.name AS product_name, ps.value.price AS product_price,
       o."partition" AS order_partition, o."offset" AS order_offset
FROM order_log o JOIN ps ON o.key = ps.key WHERE o.value IS NOT NULL
