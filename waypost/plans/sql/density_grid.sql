-- The nodes with any density, for the tables "points" (grp, x, y) and "frames" (see fitted_frames).
WITH weights AS (
    SELECT
        grp,
        floor(u)::INT + east AS ix,
        floor(v)::INT + north AS iy,
        sum((1 - abs(floor(u) + east - u)) * (1 - abs(floor(v) + north - v)) / n) AS weight
    FROM (
        SELECT
            grp, n, (x - x0) / dx AS u, (y - y0) / dy AS v,
            unnest([0, 1, 0, 1]) AS east, unnest([0, 0, 1, 1]) AS north
        FROM points JOIN frames USING (grp)
    )
    GROUP BY ALL
), axes AS (
    SELECT grp, m, unnest(['x', 'y']) AS axis, unnest([hx, hy]) AS h, unnest([dx, dy]) AS d
    FROM frames
), offsets AS (
    SELECT grp, axis, h, d, unnest(generate_series(-reach, reach))::INT AS steps
    FROM (SELECT *, least(floor(3.4 * h / d), m - 1)::INT AS reach FROM axes)
), kernels AS (
    SELECT
        grp, axis, steps,
        exp(-0.5 * (steps * d / h) ** 2) AS bell,
        bell / (sum(bell) OVER (PARTITION BY grp, axis) * d) AS tap
    FROM offsets
), along_x AS (
    SELECT grp, ix + steps AS ix, iy, sum(weight * tap) AS weight
    FROM weights JOIN kernels USING (grp)
    WHERE axis = 'x'
    GROUP BY 1, 2, 3
), along_y AS (
    SELECT grp, ix, iy + steps AS iy, sum(weight * tap) AS density
    FROM along_x JOIN kernels USING (grp)
    WHERE axis = 'y'
    GROUP BY 1, 2, 3
)
SELECT grp, ix, iy, x0 + ix * dx AS x, y0 + iy * dy AS y, density, dx, dy, m
FROM along_y JOIN frames USING (grp)
WHERE ix BETWEEN 0 AND m - 1 AND iy BETWEEN 0 AND m - 1
