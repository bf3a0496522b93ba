-- The vocabulary that vocabulary_stemming stems.
SELECT term, count(*) AS n_uses
FROM (SELECT unnest(words) AS term FROM (${typed_documents}))
GROUP BY term
