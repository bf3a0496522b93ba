SELECT source, date_trunc('hour', posted_at) AS hour_start, lang, count(*) AS n_posts
FROM (
    SELECT 'export' AS source, posted_at, lang FROM (${typed_export})
    UNION ALL
    SELECT 'docs', posted_at, lang FROM (${typed_documents})
)
GROUP BY ALL
