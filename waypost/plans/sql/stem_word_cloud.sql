SELECT coalesce(stems.stem, word) AS stem, count(*) AS n_uses
FROM (SELECT unnest(words) AS word FROM (${typed_documents}))
LEFT JOIN stems ON word = term
WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'es')
    AND length(coalesce(stems.stem, word)) >= 3
GROUP BY 1
HAVING count(*) >= 75
