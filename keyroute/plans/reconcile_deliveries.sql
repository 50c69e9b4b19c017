-- Order records without exactly one routed message.
WITH o AS (SELECT DISTINCT "partition", "offset", key, value.order_id AS order_id, "timestamp" FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
m AS (SELECT DISTINCT * FROM routed_log),
s AS (SELECT order_partition, order_offset, count(*) AS n, count(DISTINCT endpoint_id) AS e, min("timestamp") AS t FROM m GROUP BY 1, 2)
SELECT o."partition" AS order_partition, o."offset" AS order_offset, key, order_id, o."timestamp" AS order_time,
       CASE WHEN n IS NULL THEN 'missing' ELSE 'repeated' END AS status, coalesce(n, 0) AS messages,
       coalesce(e, 0) AS endpoints, t AS first_routed_at
FROM o LEFT JOIN s ON o."partition" = s.order_partition AND o."offset" = s.order_offset WHERE n IS NULL OR n > 1
