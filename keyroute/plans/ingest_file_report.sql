-- Per landed batch file: lines, valid orders, skipped and quarantined lines, header present.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM order_files
), f AS (
  SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS tf FROM l
), g AS (
  SELECT *, list_transform(tf, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN x[2:length(x) - 1] ELSE x END) AS fs,
         line_no = 1 AND list_transform(tf, lambda x: lower(x)) = ['order_id', 'price', 'product_id'] AS hdr FROM f
), c AS (
  SELECT *, regexp_full_match(t, ' *') OR regexp_matches(t, '^ *#') OR hdr AS skip,
    len(fs) = 3
      AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[3], '[+-]?[0-9]+')
      AND TRY_CAST(fs[1] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
      AND TRY_CAST(fs[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
      AND regexp_full_match(fs[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS ok
  FROM g
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT skip AND ok) AS valid,
       count(*) FILTER (WHERE skip) AS skipped, count(*) FILTER (WHERE NOT skip AND NOT ok) AS quarantined,
       bool_or(hdr) AS has_header
FROM c GROUP BY file_name
