-- Product changes, deletions, re-creations and keys touched per UTC day of effective time.
WITH c AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL),
e AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c),
o AS (SELECT *, value IS NULL AS del, lag(value IS NULL) OVER (PARTITION BY key ORDER BY eff, "partition", "offset") AS prev_del FROM e)
SELECT CAST(eff AS DATE) AS day, count(*) AS changes, count(*) FILTER (WHERE del) AS deletions,
       count(*) FILTER (WHERE NOT del AND prev_del) AS recreations, count(DISTINCT key) AS keys
FROM o GROUP BY 1
