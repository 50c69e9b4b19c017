-- Compacted product topic: per (partition, key) the record with the greatest offset, tombstones included.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, max("offset") OVER (PARTITION BY "partition", key) AS last_offset
  FROM product_log WHERE key IS NOT NULL
) WHERE "offset" = last_offset
