-- A grid around each group of the table "points" (grp, x, y, hx, hy, m).
SELECT
    grp, hx, hy, m,
    count(*) AS n,
    min(x) - 1.5 * hx AS x0,
    min(y) - 1.5 * hy AS y0,
    (max(x) + 1.5 * hx - x0) / (m - 1) AS dx,
    (max(y) + 1.5 * hy - y0) / (m - 1) AS dy
FROM points
GROUP BY grp, hx, hy, m
