SELECT
    feature, category,
    count(*) AS n_flights,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index
FROM (${placed_flights}) UNPIVOT (
    category FOR feature IN (
        unique_carrier, origin, dest, origin_city, origin_state, dest_city, dest_state
    )
)
GROUP BY feature, category
