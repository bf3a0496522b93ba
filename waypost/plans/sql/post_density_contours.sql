WITH points AS (${fine_map_points}), frames AS (${fitted_frames}), grid AS (${density_grid}),
cells AS (
    SELECT
        grp, ix - corner % 2 AS ix, iy - corner // 2 AS iy,
        coalesce(sum(density) FILTER (corner = 0), 0) AS sw,
        coalesce(sum(density) FILTER (corner = 1), 0) AS se,
        coalesce(sum(density) FILTER (corner = 2), 0) AS nw,
        coalesce(sum(density) FILTER (corner = 3), 0) AS ne
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS corner FROM grid)
    GROUP BY 1, 2, 3
), crossings AS (
    SELECT
        *,
        concat(
            if((se >= level_value) != (ne >= level_value), 'E', ''),
            if((nw >= level_value) != (ne >= level_value), 'N', ''),
            if((sw >= level_value) != (se >= level_value), 'S', ''),
            if((sw >= level_value) != (nw >= level_value), 'W', '')
        ) AS crossed,
        [1, (level_value - nw) / (ne - nw), (level_value - sw) / (se - sw), 0] AS across,
        [(level_value - se) / (ne - se), 1, 0, (level_value - sw) / (nw - sw)] AS up
    FROM cells JOIN frames USING (grp) JOIN (${density_levels}) USING (grp)
    WHERE ix BETWEEN 0 AND m - 2 AND iy BETWEEN 0 AND m - 2
), segments AS (
    SELECT
        *,
        unnest(CASE
            WHEN length(crossed) = 2 THEN [crossed]
            WHEN ((sw + se + nw + ne) / 4 >= level_value) = (sw >= level_value) THEN ['ES', 'NW']
            ELSE ['EN', 'SW']
        END) AS sides
    FROM crossings
    WHERE crossed != ''
)
SELECT
    level_rank, level_value, ix, iy, sides,
    segments.x0 + (ix + across[strpos('ENSW', sides[1])]) * dx AS x0,
    segments.y0 + (iy + up[strpos('ENSW', sides[1])]) * dy AS y0,
    segments.x0 + (ix + across[strpos('ENSW', sides[2])]) * dx AS x1,
    segments.y0 + (iy + up[strpos('ENSW', sides[2])]) * dy AS y1
FROM segments
