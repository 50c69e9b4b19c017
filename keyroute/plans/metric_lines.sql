-- Per-endpoint counters as metric lines with name validity.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ec),
es AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) rn FROM ee) WHERE rn = 1 AND value IS NOT NULL),
m AS (SELECT value.product_id AS key, value, "partition", "offset", "timestamp" FROM enriched_log WHERE value IS NOT NULL AND value.product_id IS NOT NULL),
c AS (SELECT es.value.endpoint_id AS endpoint_id, min(es.value.endpoint_url) AS endpoint_url, count(*) AS n
      FROM m JOIN es ON m.key = es.key GROUP BY 1)
SELECT 'router_' || coalesce(endpoint_id, '') || '_processed_total' AS metric_name,
       'Number of messages sent to ' || coalesce(endpoint_url, '') AS help, n AS value,
       regexp_full_match('router_' || coalesce(endpoint_id, '') || '_processed_total', '[a-zA-Z_:][a-zA-Z0-9_:]*') AS valid
FROM c
