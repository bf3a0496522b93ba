-- Thirty centred bins of the table "samples" (v).
WITH indexed AS (
    SELECT
        min(v) OVER () AS lo,
        (max(v) OVER () - lo) / 29 AS width,
        CASE WHEN width = 0 THEN 0 ELSE ceil(v / width - 0.5 - 1e-9)::BIGINT END AS k
    FROM samples
    WHERE v IS NOT NULL
), bins AS (
    SELECT lo, width, unnest(generate_series(min(k), max(k))) AS k FROM indexed GROUP BY lo, width
)
SELECT
    row_number() OVER (ORDER BY k)::INT AS bin,
    CASE WHEN width = 0 THEN lo ELSE k * width END AS centre,
    coalesce(n, 0) AS n_posts
FROM bins LEFT JOIN (SELECT k, count(*) AS n FROM indexed GROUP BY k) USING (k)
