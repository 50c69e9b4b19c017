-- Order records at or after the order-enricher group's current commit of their partition.
WITH cc AS (SELECT "partition", arg_max(committed_offset, struct_pack(t := commit_time, o := committed_offset)) AS c
            FROM committed_offsets WHERE group_id = 'order-enricher' AND topic = 'shop.orders' GROUP BY 1)
SELECT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp"
FROM order_log l LEFT JOIN cc ON l."partition" = cc."partition"
WHERE l.topic = 'shop.orders' AND (cc.c IS NULL OR l."offset" >= cc.c)
