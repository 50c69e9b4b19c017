-- Orders whose as-of product change differs from the final snapshot's.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL),
o AS (SELECT DISTINCT key, "partition", "offset", "timestamp" FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
best AS (SELECT o."partition" AS op, o."offset" AS oo,
                arg_max(struct_pack(p := pe."partition", f := pe."offset", d := pe.value IS NULL),
                        struct_pack(a := pe.eff, b := pe."partition", c := pe."offset")) AS b
         FROM o JOIN pe ON o.key = pe.key AND pe.eff <= o."timestamp" GROUP BY 1, 2),
x AS (SELECT o.*, CASE WHEN best.b.d = false THEN best.b.p END AS ap, CASE WHEN best.b.d = false THEN best.b.f END AS af,
             ps."partition" AS sp, ps."offset" AS sf
      FROM o LEFT JOIN best ON o."partition" = best.op AND o."offset" = best.oo LEFT JOIN ps ON o.key = ps.key)
SELECT "partition" AS order_partition, "offset" AS order_offset, key, af AS asof_offset, sf AS snapshot_offset
FROM x WHERE ap IS DISTINCT FROM sp OR af IS DISTINCT FROM sf
