-- Messages per endpoint id of the final table whose order id was already routed there.
WITH ec AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM endpoint_log WHERE key IS NOT NULL),
ee AS (SELECT *, max("timestamp") OVER (PARTITION BY key, "partition" ORDER BY "offset") AS eff FROM ec),
es AS (SELECT * FROM (SELECT * FROM ee QUALIFY row_number() OVER (PARTITION BY key ORDER BY eff DESC, "partition" DESC, "offset" DESC) = 1) WHERE value IS NOT NULL),
m AS (SELECT es.value.endpoint_id AS endpoint_id, e.value.order_id AS id, concat_ws('/', e.topic, e."partition", e."offset") AS rec
      FROM enriched_log e JOIN es ON e.value.product_id = es.key)
SELECT endpoint_id, count(*) AS messages, count(DISTINCT id) AS distinct_ids, count(id) - count(DISTINCT id) AS duplicates,
       count(id) - count(DISTINCT rec) FILTER (id IS NOT NULL) AS rereads
FROM m GROUP BY 1
