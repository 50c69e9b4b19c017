-- Table-topic keys with records in two or more partitions.
WITH u AS (
  SELECT DISTINCT topic, key, "partition", "offset" FROM product_log WHERE key IS NOT NULL
  UNION
  SELECT DISTINCT topic, key, "partition", "offset" FROM endpoint_log WHERE key IS NOT NULL
)
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS changes
FROM u GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
