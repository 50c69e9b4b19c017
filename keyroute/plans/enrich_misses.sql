-- Orders without a current product per key, UTC day and reason.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL),
o AS (SELECT row_number() OVER () AS rid, * FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
best AS (SELECT o.rid, arg_max(struct_pack(p := pe."partition", f := pe."offset", v := pe.value, d := pe.value IS NULL),
                               struct_pack(a := pe.eff, b := pe."partition", c := pe."offset")) AS b
         FROM o JOIN pe ON o.key = pe.key AND pe.eff <= o."timestamp" GROUP BY o.rid),
known AS (SELECT DISTINCT key FROM product_log WHERE key IS NOT NULL)
SELECT o.key, CAST(o."timestamp" AS DATE) AS day,
       CASE WHEN best.rid IS NOT NULL THEN 'deleted' WHEN known.key IS NOT NULL THEN 'no_product_yet' ELSE 'unknown_key' END AS reason,
       count(*) AS missed
FROM o LEFT JOIN best ON o.rid = best.rid LEFT JOIN known ON o.key = known.key
WHERE best.rid IS NULL OR best.b.d
GROUP BY 1, 2, 3
