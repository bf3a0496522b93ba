SELECT date_trunc('minute', posted_at) AS post_minute, lang, count(*) AS n_posts
FROM (${feed_messages})
WHERE posted_at IS NOT NULL
GROUP BY ALL
