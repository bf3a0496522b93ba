SELECT term, count(*) AS n_uses, row_number() OVER (ORDER BY count(*) DESC, term) AS term_rank
FROM (SELECT unnest(terms) AS term FROM (${typed_documents}))
GROUP BY term
