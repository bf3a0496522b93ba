-- A 512-point density curve for each group of the table "samples" (grp, v), from every value.
WITH rules AS (
    SELECT
        grp,
        count(v) AS n_values,
        min(v) AS lo,
        max(v) AS hi,
        stddev_samp(v) AS deviation,
        least(deviation, (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34) AS spread,
        0.9 * coalesce(nullif(spread, 0), nullif(deviation, 0), 1) * n_values ** -0.2 AS bandwidth
    FROM samples
    GROUP BY grp
    HAVING count(v) >= 2
), points AS (
    SELECT *, lo + point_no * (hi - lo) / 511 AS x
    FROM (SELECT *, unnest(range(512))::INT AS point_no FROM rules)
)
SELECT
    points.grp, point_no, x, n_values, bandwidth,
    avg(exp(-0.5 * ((x - v) / bandwidth) ** 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN samples ON points.grp IS NOT DISTINCT FROM samples.grp
GROUP BY ALL
