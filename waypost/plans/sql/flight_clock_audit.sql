WITH clocks AS (
    SELECT column_name, value AS clock_text, count(*) AS n_rows
    FROM (${flight_values})
    WHERE column_name IN ('dep_time', 'crs_dep_time', 'crs_arr_time') AND value IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(piece, ' *[+-]?\d+ *') THEN try_cast(piece AS INT) END
            FOR piece IN [clock_text, clock_text[1:2], clock_text[2:3]]
        ] AS parts
    FROM clocks
)
SELECT
    column_name, clock_text, n_rows,
    CASE WHEN parts[1] BETWEEN 0 AND 2400 AND parts[1] % 100 < 60
        THEN parts[1] // 100 * 60 + parts[1] % 100 END AS clock_minutes,
    parts[2] * 60 + parts[3] AS overlap_minutes
FROM readings
