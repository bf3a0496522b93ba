WITH placed AS (
    SELECT
        posted_at, post_id,
        row_number() OVER (ORDER BY posted_at, post_id) AS place,
        greatest(count(*) OVER () - 500, 0) AS before_tail
    FROM (${typed_export})
    WHERE posted_at IS NOT NULL
)
SELECT 'head' AS which_end, place::INT AS row_no, posted_at, post_id FROM placed WHERE place <= 500
UNION ALL
SELECT 'tail', (place - before_tail)::INT, posted_at, post_id FROM placed WHERE place > before_tail
