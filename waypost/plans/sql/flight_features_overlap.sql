WITH readings AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(t[1:2], ' *[+-]?\d+ *')
                    AND regexp_full_match(t[2:3], ' *[+-]?\d+ *')
                THEN try_cast(t[1:2] AS INT) * 60 + try_cast(t[2:3] AS INT) END
            FOR t IN [dep_time, crs_dep_time, crs_arr_time]
        ] AS clocks
    FROM (${typed_flights})
), timed AS (
    SELECT * REPLACE (
        clocks[1] AS dep_minutes, clocks[2] AS crs_dep_minutes, clocks[3] AS crs_arr_minutes
    )
    FROM readings
)
SELECT * FROM (${feature_columns})
