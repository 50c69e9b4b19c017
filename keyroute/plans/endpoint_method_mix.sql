-- Per current endpoint id and normalised method: product keys, raw spellings, and whether the id is inconsistent.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL),
per AS (SELECT value.endpoint_id AS endpoint_id, upper(trim(value.http_method)) AS method, count(*) AS product_keys,
               count(DISTINCT value.http_method) AS spellings FROM es GROUP BY 1, 2),
ids AS (SELECT endpoint_id, count(method) AS m, max(spellings) AS s FROM per GROUP BY 1)
SELECT per.endpoint_id, method, product_keys, spellings, ids.m > 1 OR ids.s > 1 AS inconsistent
FROM per LEFT JOIN ids ON per.endpoint_id IS NOT DISTINCT FROM ids.endpoint_id
