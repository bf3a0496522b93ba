-- The points and settings of the fine map.
SELECT 0 AS grp, lon AS x, lat AS y, 4.5e-3 AS hx, 6.8e-3 AS hy, 1000 AS m
FROM (${typed_export})
WHERE is_on_map
