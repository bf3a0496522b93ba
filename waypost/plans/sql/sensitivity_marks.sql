SELECT
    lang,
    count(*) AS n_marked,
    count(*) FILTER (possibly_sensitive) AS n_sensitive,
    avg(possibly_sensitive::INT) AS sensitive_share
FROM post_docs
WHERE possibly_sensitive IS NOT NULL
GROUP BY lang
