-- Orders to products as of each order, then to endpoints as of each order under the product's id.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL),
ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL),
o AS (SELECT row_number() OVER () AS rid, * FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
best AS (SELECT o.rid, arg_max(struct_pack(p := pe."partition", f := pe."offset", v := pe.value, d := pe.value IS NULL),
                               struct_pack(a := pe.eff, b := pe."partition", c := pe."offset")) AS b
         FROM o JOIN pe ON o.key = pe.key AND pe.eff <= o."timestamp" GROUP BY o.rid),
r AS (SELECT o.*, best.b.v AS product FROM o JOIN best ON o.rid = best.rid WHERE NOT best.b.d),
eb AS (SELECT r.rid, arg_max(struct_pack(v := ee.value, d := ee.value IS NULL),
                             struct_pack(a := ee.eff, b := ee."partition", c := ee."offset")) AS b
       FROM r JOIN ee ON r.product.product_id = ee.key AND ee.eff <= r."timestamp" GROUP BY r.rid)
SELECT r.product.product_id AS key, r.value.order_id AS message_id, eb.b.v.endpoint_id AS endpoint_id,
       eb.b.v.endpoint_url AS endpoint_url, eb.b.v.http_method AS http_method, r.value.price AS price,
       r.product.product_id AS product_id, r.product.name AS product_name, r.product.price AS product_price,
       r."partition" AS order_partition, r."offset" AS order_offset
FROM r JOIN eb ON r.rid = eb.rid WHERE NOT eb.b.d
