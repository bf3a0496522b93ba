-- One row per flight and column, with the value as text and, where readable, as a number.
SELECT
    column_name,
    value,
    CASE WHEN regexp_full_match(value, ${number_pattern}) AND isfinite(try_cast(value AS DOUBLE))
        THEN try_cast(value AS DOUBLE) END AS number,
    column_name IN (
        'arr_time', 'actual_elapsed_time', 'air_time', 'taxi_in', 'cancellation_code', 'diverted',
        'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay'
    ) AS is_after_the_fact
FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
