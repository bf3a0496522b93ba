WITH numbers AS (
    SELECT * FROM (${flight_values})
    WHERE column_name IN ('arr_delay', 'dep_delay', 'crs_elapsed_time', 'distance', 'taxi_out')
)
SELECT * FROM (${column_quartiles})
