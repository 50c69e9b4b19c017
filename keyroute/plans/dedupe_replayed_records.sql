-- Order dump with copies of the same (topic, partition, offset) removed.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM order_log
