WITH features AS (${flight_features}), origins AS (
    SELECT origin, row_number() OVER (ORDER BY count(*) DESC, origin) - 1 AS origin_rank
    FROM features
    WHERE origin IS NOT NULL
    GROUP BY origin
), inputs AS (
    SELECT
        unique_carrier, flight_num, origin, date_epoch, arr_delay,
        COLUMNS('^(dep_delay|taxi_out|dep_time_...|day_of_week_sin)$') AS 'input_\1',
        origin_rank AS input_origin,
        date_epoch AS input_date_epoch
    FROM features JOIN origins USING (origin)
)
SELECT
    unique_carrier, flight_num, origin, date_epoch, arr_delay,
    coalesce(COLUMNS('^input_(.*)') / nullif(stddev_samp(COLUMNS('^input_(.*)')) OVER (), 0), 0)
        AS '\1_scaled'
FROM inputs
WHERE COLUMNS('^input_(.*)') IS NOT NULL
