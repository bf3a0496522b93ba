-- The cleaned terms of the table "tags" (lang, post_date, hashtag), ranked per language and day.
SELECT
    lang, post_date,
    replace(word, '_', '') AS term,
    count(*) AS n_uses,
    row_number() OVER (PARTITION BY lang, post_date ORDER BY count(*) DESC, term)::INT AS term_rank
FROM (SELECT lang, post_date, regexp_replace(lower(hashtag), '[#0-9]', '', 'g') AS word FROM tags)
ANTI JOIN stop_words USING (lang, word)
WHERE length(term) >= 3 AND term NOT IN ('https', 'tco', 'com')
GROUP BY lang, post_date, term
