SELECT
    lang,
    word AS term,
    count(*) AS n_uses,
    row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS term_rank
FROM (SELECT lang, unnest(words) AS word FROM (${typed_documents}))
ANTI JOIN stop_words USING (lang, word)
WHERE lang IS NOT NULL AND length(word) >= 3
GROUP BY lang, word
QUALIFY term_rank <= 25
