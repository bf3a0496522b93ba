-- The English rows of the table "posts" (lang, terms), with their sentiment scores.
WITH listed AS (
    SELECT
        *,
        (SELECT list(word) FROM lexicon WHERE category = 'positive') AS good,
        (SELECT list(word) FROM lexicon WHERE category = 'negative') AS bad
    FROM posts
    WHERE lang = 'en'
), hits AS (
    SELECT
        * EXCLUDE (good, bad),
        len(terms)::INT AS n_terms,
        len([t FOR t IN terms IF list_contains(good, t)]) AS n_good,
        len([t FOR t IN terms IF list_contains(bad, t)]) AS n_bad
    FROM listed
)
SELECT
    *,
    n_good / nullif(n_terms, 0) AS positivity,
    n_bad / nullif(n_terms, 0) AS negativity,
    (n_good - n_bad) / nullif(n_terms, 0) AS sentiment
FROM hits
