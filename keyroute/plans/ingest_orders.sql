-- Valid order lines of the landed batch files, keyed by product id.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM order_files
), f AS (
  SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS tf FROM l
), g AS (
  SELECT *, list_transform(tf, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN x[2:length(x) - 1] ELSE x END) AS fs FROM f
), c AS (
  SELECT *,
    regexp_full_match(t, ' *') OR regexp_matches(t, '^ *#') OR
      (line_no = 1 AND list_transform(tf, lambda x: lower(x)) = ['order_id', 'price', 'product_id']) AS skip
  FROM g
)
SELECT CAST(fs[3] AS INTEGER) AS key, CAST(fs[1] AS INTEGER) AS order_id, CAST(fs[2] AS FLOAT) AS price,
       CAST(fs[3] AS INTEGER) AS product_id, file_name, line_no
FROM c
WHERE NOT skip AND len(fs) = 3
  AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[3], '[+-]?[0-9]+')
  AND TRY_CAST(fs[1] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  AND TRY_CAST(fs[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  AND regexp_full_match(fs[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
