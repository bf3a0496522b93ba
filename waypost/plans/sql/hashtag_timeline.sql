WITH uses AS (
    SELECT date_trunc('hour', posted_at) AS hour_start, lower(unnest(hashtags))[2:] AS tag
    FROM (${typed_export})
    WHERE is_located AND posted_at IS NOT NULL
), ranks AS (
    SELECT tag, row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS tag_rank
    FROM uses
    GROUP BY tag
)
SELECT tag, tag_rank, hour_start, count(*) AS n_uses
FROM uses JOIN ranks USING (tag)
WHERE tag_rank <= 10
GROUP BY ALL
