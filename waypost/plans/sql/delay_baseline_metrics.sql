SELECT
    unique_carrier,
    count(*) AS n_flights,
    avg((delay - int_dep_delay) ** 2) AS mse,
    sqrt(mse) AS rmse,
    CASE WHEN count(DISTINCT delay) > 1 THEN 1 - mse / var_pop(delay) END AS r2
FROM (${typed_flights})
WHERE delay IS NOT NULL AND int_dep_delay IS NOT NULL
GROUP BY unique_carrier
