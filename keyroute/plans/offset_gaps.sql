-- Missing, repeated and conflicting offsets per topic partition across all dumps.
WITH r AS (
  SELECT topic, "partition", "offset", count(*) AS n, count(DISTINCT md5(CAST(struct_pack(key := key, value := value, ts := "timestamp") AS VARCHAR))) AS v FROM order_log GROUP BY 1, 2, 3
  UNION ALL SELECT topic, "partition", "offset", count(*), count(DISTINCT md5(CAST(struct_pack(key := key, value := value, ts := "timestamp") AS VARCHAR))) FROM product_log GROUP BY 1, 2, 3
  UNION ALL SELECT topic, "partition", "offset", count(*), count(DISTINCT md5(CAST(struct_pack(key := key, value := value, ts := "timestamp") AS VARCHAR))) FROM endpoint_log GROUP BY 1, 2, 3
  UNION ALL SELECT topic, "partition", "offset", count(*), count(DISTINCT md5(CAST(struct_pack(key := key, value := value, ts := "timestamp") AS VARCHAR))) FROM enriched_log GROUP BY 1, 2, 3
  UNION ALL SELECT topic, "partition", "offset", count(*), count(DISTINCT md5(CAST(struct_pack(key := key, value := value, ts := "timestamp") AS VARCHAR))) FROM wire_log GROUP BY 1, 2, 3
)
SELECT topic, "partition", sum(n)::BIGINT AS records, count(*) AS distinct_offsets, max("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets, count(*) FILTER (WHERE v > 1) AS conflicting
FROM r GROUP BY 1, 2
