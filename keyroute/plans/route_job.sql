-- Enriched orders routed to the endpoint current under their product id at their time.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL),
m AS (SELECT value.product_id AS key, value, "partition", "offset", "timestamp" FROM enriched_log WHERE value IS NOT NULL AND value.product_id IS NOT NULL),
mr AS (SELECT row_number() OVER () AS rid, * FROM m),
b AS (SELECT mr.rid, arg_max(struct_pack(v := ee.value, d := ee.value IS NULL),
                            struct_pack(a := ee.eff, p := ee."partition", o := ee."offset")) AS b
      FROM mr JOIN ee ON mr.key = ee.key AND ee.eff <= mr."timestamp" GROUP BY mr.rid)
SELECT mr.key, mr.value.order_id AS message_id, b.b.v.endpoint_id AS endpoint_id, b.b.v.endpoint_url AS endpoint_url,
       b.b.v.http_method AS http_method, mr.value.order_id AS order_id, mr.value.price AS price,
       mr.value.product_id AS product_id, mr.value.product_name AS product_name, mr.value.product_price AS product_price,
       mr."partition" AS source_partition, mr."offset" AS source_offset, mr."timestamp"
FROM mr JOIN b ON mr.rid = b.rid WHERE NOT b.b.d
