SELECT
    lang,
    count(*) AS n_posts,
    count(DISTINCT user_id) AS n_authors,
    count(document ->> 'geo') AS n_geo,
    count(*) FILTER (json_type(document, '$.possibly_sensitive') = 'BOOLEAN') AS n_sensitive_set,
    min(followers_count) AS followers_min,
    avg(followers_count) AS followers_mean,
    max(followers_count) AS followers_max
FROM (${region_matches})
WHERE region_name = 'peninsula'
GROUP BY lang
