-- Orders without a product or endpoint at their time that have both in the final tables.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset") AS eff FROM pc),
ps AS (SELECT * FROM pe QUALIFY row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) = 1),
ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset") AS eff FROM ec),
es AS (SELECT * FROM ee QUALIFY row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) = 1),
o AS (SELECT DISTINCT "partition" AS p, "offset" AS f, key, value, "timestamp" AS t FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT o.*, pe.value AS product FROM o LEFT JOIN pe ON o.key = pe.key AND pe.eff <= o.t
      QUALIFY row_number() OVER (PARTITION BY p, f ORDER BY pe.eff DESC NULLS LAST, pe."partition" DESC, pe."offset" DESC) = 1),
b AS (SELECT a.*, ee.value AS endpoint FROM a LEFT JOIN ee ON a.product.product_id = ee.key AND ee.eff <= a.t
      QUALIFY row_number() OVER (PARTITION BY p, f ORDER BY ee.eff DESC NULLS LAST, ee."partition" DESC, ee."offset" DESC) = 1)
SELECT b.p AS order_partition, b.f AS order_offset, CASE WHEN b.product IS NULL THEN 'product' ELSE 'endpoint' END AS failed_step,
       ps.value.product_id AS key, b.value.order_id AS message_id, es.value.endpoint_id AS endpoint_id,
       es.value.endpoint_url AS endpoint_url, es.value.http_method AS http_method, b.value.price AS price,
       ps.value.name AS product_name, ps.value.price AS product_price
FROM b JOIN ps ON b.key = ps.key JOIN es ON ps.value.product_id = es.key
WHERE (b.product IS NULL OR b.endpoint IS NULL) AND ps.value IS NOT NULL AND es.value IS NOT NULL
