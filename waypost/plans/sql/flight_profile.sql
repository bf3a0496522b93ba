SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = 'NA') AS n_na,
    count(number) AS n_numbers,
    avg(number) AS mean_value,
    stddev_samp(number) AS deviation,
    min(number) AS min_value,
    max(number) AS max_value
FROM (${flight_values})
WHERE NOT is_after_the_fact
GROUP BY column_name
