SELECT word, count(*) AS n_uses, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank
FROM (SELECT unnest(terms) AS word FROM (${typed_documents}) WHERE lang = 'en')
WHERE word IN (SELECT word FROM lexicon WHERE category = 'joy')
GROUP BY word
