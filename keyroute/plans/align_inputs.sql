-- Product changes and orders per key in processing order.
WITH pc AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
pe AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM pc),
ps AS (SELECT key, value, "partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM pe) WHERE rn = 1 AND value IS NOT NULL),
u AS (SELECT key, 'table' AS side, 0 AS r, "partition", "offset", eff AS event_time, value IS NULL AS is_delete FROM pe
      UNION ALL
      SELECT DISTINCT key, 'stream', 1, "partition", "offset", "timestamp", false FROM order_log WHERE key IS NOT NULL)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY event_time, r, "partition", "offset") AS seq,
       side, "partition", "offset", event_time, is_delete FROM u
