SELECT
    lang,
    count(*) AS n_posts,
    count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, lang NULLS LAST)::INT AS lang_rank
FROM post_docs
GROUP BY lang
