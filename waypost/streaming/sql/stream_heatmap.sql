WITH points AS (
    SELECT 0 AS grp, lon AS x, lat AS y
    FROM (${feed_messages})
    WHERE post_id IS NOT NULL AND lon > -12 AND lon < 7 AND lat > 35 AND lat < 44
), frames AS (
    SELECT
        grp, 3e-1 AS hx, 3e-1 AS hy, 100 AS m, count(*) AS n,
        -12 AS x0, 35 AS y0, 19 / 99 AS dx, 9 / 99 AS dy
    FROM points
    GROUP BY grp
)
SELECT ix, iy, x, y, density FROM (${visible_nodes})
