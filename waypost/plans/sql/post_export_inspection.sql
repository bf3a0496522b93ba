SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = 'NA') AS n_na,
    count(*) FILTER (regexp_full_match(value, '[\t-\r\x85\pZ]*')) AS n_blank,
    max(length(value))::INT AS max_length
FROM post_export UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
