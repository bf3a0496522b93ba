WITH delays AS (
    SELECT delay, min(delay) OVER () AS lo, (max(delay) OVER () - lo) / 30 AS width
    FROM (${typed_flights})
    WHERE delay IS NOT NULL
), counts AS (
    SELECT
        CASE WHEN width = 0 THEN 1 ELSE greatest(1, ceil((delay - lo) / width - 1e-9)) END AS bin,
        count(*) AS n
    FROM delays
    GROUP BY ALL
), bins AS (
    SELECT lo, width, unnest(generate_series(1, 30))::INT AS bin
    FROM (SELECT DISTINCT lo, width FROM delays)
)
SELECT
    bins.bin,
    lo + (bins.bin - 1) * width AS lower_edge,
    lo + bins.bin * width AS upper_edge,
    coalesce(n, 0) AS n_flights
FROM bins LEFT JOIN counts ON bins.bin = counts.bin
