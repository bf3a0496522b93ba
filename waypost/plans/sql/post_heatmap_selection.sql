WITH points AS (
    SELECT 0 AS grp, lon AS x, lat AS y, 3e-1 AS hx, 3e-1 AS hy, 200 AS m
    FROM (${typed_export})
    WHERE is_on_map AND lang = 'es' AND day BETWEEN '2016-04-15' AND '2016-04-19'
        AND post_text ILIKE '%velmi%'
), frames AS (${fitted_frames})
SELECT ix, iy, x, y, density, intensity FROM (${visible_nodes})
