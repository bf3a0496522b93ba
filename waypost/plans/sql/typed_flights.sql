-- Each flight with what can be read from its text: int_* columns, *_minutes, delay and flight_date.
WITH numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(COLUMNS(*), ' *[+-]?\d+ *')
            THEN try_cast(COLUMNS(*) AS INT) END AS 'int_\0',
        CASE WHEN regexp_full_match(arr_delay, ${number_pattern})
                AND isfinite(try_cast(arr_delay AS DOUBLE))
            THEN try_cast(arr_delay AS DOUBLE) END AS delay
    FROM flights
)
SELECT
    *,
    CASE WHEN COLUMNS('^int_(.*(?:dep|arr))_time$') BETWEEN 0 AND 2400
            AND COLUMNS('^int_(.*(?:dep|arr))_time$') % 100 < 60
        THEN COLUMNS('^int_(.*(?:dep|arr))_time$') // 100 * 60
            + COLUMNS('^int_(.*(?:dep|arr))_time$') % 100 END AS '\1_minutes',
    CASE WHEN int_flight_year BETWEEN 1 AND 9999
        THEN try(make_date(int_flight_year, int_flight_month, int_day_of_month)) END AS flight_date
FROM numbers
