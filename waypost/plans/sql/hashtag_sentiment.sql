WITH posts AS (${typed_documents})
SELECT
    tag,
    count(*) AS n_posts,
    count(*) FILTER (sentiment > 0) AS n_positive,
    count(*) FILTER (sentiment < 0) AS n_negative,
    avg(sentiment) AS mean_sentiment
FROM (
    SELECT sentiment, unnest(list_distinct([lower(h.text) FOR h IN entities.hashtags])) AS tag
    FROM (${scored_posts})
)
WHERE tag IS NOT NULL
GROUP BY tag
