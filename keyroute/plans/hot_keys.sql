-- The twenty keys with the most order records and their share of all order records.
WITH c AS (SELECT key, count(*) AS records FROM order_log WHERE key IS NOT NULL GROUP BY key),
t AS (SELECT count(*) AS n FROM order_log)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank, key, records,
       records / t.n AS share
FROM c, t ORDER BY rank LIMIT 20
