SELECT column_name, value AS column_value, count(*) AS n_rows
FROM (${flight_values})
WHERE NOT is_after_the_fact OR column_name = 'cancellation_code'
GROUP BY ALL
