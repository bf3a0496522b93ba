WITH usable AS (
    SELECT * FROM (${typed_flights}) WHERE delay IS NOT NULL AND origin IS NOT NULL
), origins AS (
    SELECT
        origin,
        (row_number() OVER (ORDER BY count(*) DESC, origin) - 1)::INT AS origin_index,
        (count(*) OVER () - 1)::INT AS vector_size
    FROM usable
    WHERE int_flight_year < 2008
    GROUP BY origin
)
SELECT
    flight_month, day_of_month, unique_carrier, flight_num, origin, origin_index, vector_size,
    nullif(origin_index, vector_size) AS hot_position
FROM usable JOIN origins USING (origin)
WHERE int_flight_year >= 2008
