-- Each order counted once, by its last record, per UTC day and product.
WITH o AS (SELECT DISTINCT value, "partition", "offset", "timestamp" FROM enriched_log WHERE value.order_id IS NOT NULL),
l AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY value.order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT CAST("timestamp" AS DATE) AS day, value.product_id AS product_id, count(*) AS orders,
       sum(CAST(value.price AS DOUBLE)) AS revenue, sum(CAST(value.product_price AS DOUBLE)) AS catalog_value
FROM l GROUP BY 1, 2
