-- The exact counts that flight_distinct_counts_approx estimates.
SELECT
    column_name,
    count(nullif(value, 'NA')) AS n_present,
    count(DISTINCT nullif(value, 'NA')) AS n_distinct
FROM (${flight_values})
GROUP BY column_name
