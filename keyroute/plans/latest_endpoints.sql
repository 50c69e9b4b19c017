-- Current endpoint table: per key the last change by (effective time, partition, offset); tombstones drop the key.
WITH c AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL
), e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) AS rn FROM e
)
SELECT key, value.endpoint_id AS endpoint_id, value.endpoint_url AS endpoint_url, value.http_method AS http_method,
       "partition", "offset", "timestamp"
FROM r WHERE rn = 1 AND value IS NOT NULL
