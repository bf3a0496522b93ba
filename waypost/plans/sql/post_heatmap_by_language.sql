WITH points AS (
    SELECT lang AS grp, lon AS x, lat AS y, 1e-1 AS hx, 1e-1 AS hy, 100 AS m
    FROM (${typed_export})
    WHERE is_on_map AND is_offered AND day IS NOT NULL
), frames AS (${fitted_frames})
SELECT grp AS lang, ix, iy, x, y, density, intensity FROM (${visible_nodes})
