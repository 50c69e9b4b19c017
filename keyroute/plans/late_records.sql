-- Order records with a timestamp earlier than some record before them in their partition.
WITH d AS (SELECT DISTINCT key, "partition", "offset", "timestamp" FROM order_log),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM d)
SELECT "partition", "offset", key, "timestamp", high_water,
       CAST(floor((epoch_us(high_water) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM h WHERE "timestamp" < high_water
