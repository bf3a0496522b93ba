SELECT
    cell_lon, cell_lat, tag,
    count(*) AS n_uses,
    row_number() OVER (PARTITION BY cell_lon, cell_lat ORDER BY count(*) DESC, tag)::INT AS tag_rank
FROM (
    SELECT
        floor(lon)::INT AS cell_lon, floor(lat)::INT AS cell_lat, lower(unnest(hashtags))[2:] AS tag
    FROM (${typed_export})
    WHERE is_on_map
)
GROUP BY cell_lon, cell_lat, tag
QUALIFY tag_rank <= 10
