-- The contour levels of each group of the table "grid" (see density_grid).
WITH ranges AS (
    SELECT
        grp,
        CASE WHEN count(*) = max(m) * max(m) THEN min(density) ELSE 0 END AS lo,
        max(density) AS hi
    FROM grid
    GROUP BY grp
), steps AS (
    SELECT grp, lo, hi, min(size) AS step
    FROM (SELECT *, unnest([1, 2, 5, 10]) * 10 ** floor(log10((hi - lo) / 10)) AS size FROM ranges)
    WHERE size >= (hi - lo) / 10
    GROUP BY ALL
)
SELECT
    grp,
    row_number() OVER (PARTITION BY grp ORDER BY level_value)::INT AS level_rank,
    level_value
FROM (SELECT *, (floor(lo / step) + unnest(range(12))) * step AS level_value FROM steps)
WHERE level_value > lo AND level_value < hi
