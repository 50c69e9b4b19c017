-- Each order joined to the product change current at its timestamp (brute force over all earlier changes).
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL),
o AS (SELECT row_number() OVER () AS rid, * FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
best AS (SELECT o.rid, arg_max(struct_pack(p := pe."partition", f := pe."offset", v := pe.value, d := pe.value IS NULL),
                               struct_pack(a := pe.eff, b := pe."partition", c := pe."offset")) AS b
         FROM o JOIN pe ON o.key = pe.key AND pe.eff <= o."timestamp" GROUP BY o.rid)
SELECT o.key, o.value.order_id AS order_id, o.value.price AS price, best.b.v.product_id AS product_id,
       best.b.v.name AS product_name, best.b.v.price AS product_price,
       o."partition" AS order_partition, o."offset" AS order_offset, best.b.f AS product_offset
FROM o JOIN best ON o.rid = best.rid WHERE NOT best.b.d
