WITH aged AS (
    SELECT
        delay,
        CASE WHEN regexp_full_match(built_year, ' *[+-]?\d+ *')
            THEN try(int_flight_year - built_year::INT) END AS age
    FROM (${typed_flights}) LEFT JOIN planes USING (tail_num)
    WHERE delay IS NOT NULL
)
SELECT
    coalesce(age, (SELECT floor(avg(age)) FROM aged), 10)::INT AS plane_age,
    count(*) AS n_flights,
    count(*) FILTER (age IS NULL) AS n_filled,
    avg(delay) AS mean_delay,
    median(delay) AS median_delay
FROM aged
GROUP BY plane_age
