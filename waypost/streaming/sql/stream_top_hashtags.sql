WITH tags AS (
    SELECT
        lang,
        posted_at::DATE AS post_date,
        unnest(regexp_extract_all(post_text, '#[\pL\pN_]+')) AS hashtag
    FROM (${feed_messages})
    WHERE posted_at IS NOT NULL AND lang IS NOT NULL
)
SELECT * FROM (${ranked_hashtag_terms}) WHERE term_rank <= 10
