-- The feature table of "timed", which is laid out like typed_flights.
SELECT
    int_flight_year AS flight_year,
    unique_carrier, flight_num, tail_num, origin, dest,
    int_crs_elapsed_time AS crs_elapsed_time,
    delay AS arr_delay,
    int_dep_delay AS dep_delay,
    int_distance AS distance,
    coalesce(int_taxi_out, 15) AS taxi_out,
    coalesce(int_day_of_week > 5, false) AS is_weekend,
    epoch(flight_date)::BIGINT AS date_epoch,
    sin(2 * pi() * dep_minutes / 1440) AS dep_time_sin,
    cos(2 * pi() * dep_minutes / 1440) AS dep_time_cos,
    sin(2 * pi() * crs_dep_minutes / 1440) AS crs_dep_time_sin,
    cos(2 * pi() * crs_dep_minutes / 1440) AS crs_dep_time_cos,
    sin(2 * pi() * crs_arr_minutes / 1440) AS crs_arr_time_sin,
    cos(2 * pi() * crs_arr_minutes / 1440) AS crs_arr_time_cos,
    sin(2 * pi() * int_day_of_week / 7) AS day_of_week_sin
FROM timed
WHERE delay IS NOT NULL
