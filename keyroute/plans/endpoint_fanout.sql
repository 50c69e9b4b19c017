-- Per endpoint id of the current endpoint table: product keys, distinct URLs and methods.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL)
SELECT value.endpoint_id AS endpoint_id, count(*) AS product_keys, count(DISTINCT value.endpoint_url) AS urls,
       count(DISTINCT value.http_method) AS methods
FROM es GROUP BY 1
