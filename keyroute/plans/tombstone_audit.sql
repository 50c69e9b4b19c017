-- Per key with deletions: count, last deletion's effective time, deleted now, values right after a deletion.
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM product_log WHERE key IS NOT NULL
), e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c
), o AS (
  SELECT *, value IS NULL AS del,
         lag(value IS NULL) OVER (PARTITION BY key ORDER BY eff, "partition", "offset") AS prev_del,
         row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) AS rn
  FROM e
)
SELECT key, count(*) FILTER (WHERE del) AS deletions, max(eff) FILTER (WHERE del) AS last_deleted_at,
       bool_or(del AND rn = 1) AS deleted_now,
       count(*) FILTER (WHERE NOT del AND prev_del) AS recreated
FROM o GROUP BY key HAVING count(*) FILTER (WHERE del) > 0
