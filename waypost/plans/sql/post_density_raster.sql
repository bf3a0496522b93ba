WITH points AS (${fine_map_points}), frames AS (${fitted_frames})
SELECT
    ix, iy,
    x - dx / 2 AS west, x + dx / 2 AS east, y - dy / 2 AS south, y + dy / 2 AS north,
    density, intensity
FROM (${visible_nodes})
