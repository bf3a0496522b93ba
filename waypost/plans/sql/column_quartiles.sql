-- The quartile summary of the table "numbers" (column_name, number).
SELECT
    column_name,
    count(number) AS n_values,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median_value,
    avg(number) AS mean_value,
    quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value
FROM numbers
GROUP BY column_name
