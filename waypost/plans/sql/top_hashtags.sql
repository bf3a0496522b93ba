WITH tags AS (
    SELECT lang, day AS post_date, unnest(hashtags) AS hashtag
    FROM (${typed_export})
    WHERE is_located AND is_offered AND day IS NOT NULL
)
SELECT * FROM (${ranked_hashtag_terms}) WHERE term_rank <= 25
