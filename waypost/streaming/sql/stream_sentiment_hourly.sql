WITH posts AS (
    SELECT lang, posted_at, ${terms} AS terms FROM (${feed_messages}) WHERE posted_at IS NOT NULL
)
SELECT
    date_trunc('hour', posted_at) AS hour_start,
    count(*) AS n_posts,
    count(sentiment) AS n_scored,
    avg(sentiment) AS mean_sentiment
FROM (${scored_posts})
GROUP BY ALL
