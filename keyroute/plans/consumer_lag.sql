-- Lag of every committing group on every partition of its topics.
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM order_log WHERE topic = 'shop.orders' GROUP BY 1, 2
              UNION ALL
              SELECT topic, "partition", max("offset") + 1 FROM enriched_log WHERE topic = 'shop.orders-enriched' GROUP BY 1, 2),
cc AS (SELECT group_id, topic, "partition", arg_max(committed_offset, struct_pack(t := commit_time, o := committed_offset)) AS c
       FROM committed_offsets GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT group_id, topic FROM committed_offsets)
SELECT g.group_id, g.topic, ends."partition", ends.log_end, cc.c AS committed_offset,
       greatest(ends.log_end - coalesce(cc.c, 0), 0) AS lag
FROM g JOIN ends ON g.topic = ends.topic
LEFT JOIN cc ON cc.group_id = g.group_id AND cc.topic = g.topic AND cc."partition" = ends."partition"
