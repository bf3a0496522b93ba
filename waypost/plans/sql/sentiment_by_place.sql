WITH posts AS (${typed_documents})
SELECT
    place.country_code AS country_code,
    place.name AS place_name,
    posted_at::DATE AS post_date,
    count(*) AS n_posts,
    count(sentiment) AS n_scored,
    avg(sentiment) AS mean_sentiment,
    median(sentiment) AS median_sentiment
FROM (${scored_posts})
WHERE place.name IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL
