WITH points AS (
    SELECT 0 AS grp, lon AS x, lat AS y, 1e-3 AS hx, 1e-3 AS hy, 100 AS m
    FROM (${typed_export})
    WHERE is_on_map AND day IS NOT NULL
), frames AS (${fitted_frames})
SELECT ix, iy, x, y, density, intensity FROM (${visible_nodes})
