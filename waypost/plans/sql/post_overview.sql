SELECT
    count(*) AS n_posts,
    count(geo) AS n_geo,
    count(possibly_sensitive) AS n_sensitive_set,
    count(*) FILTER (lang = 'en') AS n_english,
    min(author.followers_count) AS followers_min,
    avg(author.followers_count) AS followers_mean,
    max(author.followers_count) AS followers_max,
    min(posted_at) AS first_at,
    max(posted_at) AS last_at
FROM (${typed_documents})
