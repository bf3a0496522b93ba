WITH features AS (
    SELECT
        delay,
        int_flight_year::DOUBLE AS flight_year,
        int_crs_elapsed_time AS crs_elapsed_time,
        int_dep_delay AS dep_delay,
        int_distance AS distance,
        coalesce(int_taxi_out, 15) AS taxi_out,
        epoch(flight_date) AS date_epoch,
        coalesce(int_day_of_week > 5, false)::INT AS is_weekend,
        sin(2 * pi() * COLUMNS('^(dep|crs_dep|crs_arr)_minutes$') / 1440) AS '\1_time_sin',
        cos(2 * pi() * COLUMNS('^(dep|crs_dep|crs_arr)_minutes$') / 1440) AS '\1_time_cos',
        sin(2 * pi() * int_day_of_week / 7) AS day_of_week_sin,
        cos(2 * pi() * int_day_of_week / 7) AS day_of_week_cos,
        sin(2 * pi() * int_flight_month / 12) AS month_sin,
        cos(2 * pi() * int_flight_month / 12) AS month_cos,
        sin(2 * pi() * int_day_of_month / 31) AS day_of_month_sin,
        cos(2 * pi() * int_day_of_month / 31) AS day_of_month_cos
    FROM (${typed_flights})
    WHERE delay IS NOT NULL
)
SELECT
    feature,
    count(value) AS n_pairs,
    CASE WHEN isfinite(corr(delay, value)) THEN corr(delay, value) END AS correlation
FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (delay))))
GROUP BY feature
