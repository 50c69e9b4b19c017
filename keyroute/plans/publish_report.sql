-- Records, tombstones and offset range per topic partition of the raw topic dump.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value IS NULL AS tomb, "timestamp" FROM wire_log)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE tomb) AS tombstones,
       min("offset") AS first_offset, max("offset") AS last_offset, max("timestamp") AS last_timestamp
FROM d GROUP BY 1, 2
