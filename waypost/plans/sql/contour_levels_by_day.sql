WITH points AS (
    SELECT day AS grp, lon AS x, lat AS y, 1e-1 AS hx, 1e-1 AS hy, 200 AS m
    FROM (${typed_export})
    WHERE is_on_map AND day IS NOT NULL
), frames AS (${fitted_frames}), grid AS (${density_grid})
SELECT
    grp AS post_date, level_rank, level_value,
    count(*)::INT AS n_nodes,
    sum(dx * dy) AS area,
    sum(density * dx * dy) AS mass
FROM grid JOIN (${density_levels}) USING (grp)
WHERE density >= level_value
GROUP BY ALL
