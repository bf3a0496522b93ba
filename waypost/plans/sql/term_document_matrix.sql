SELECT post_id, term, count(*) AS n_uses
FROM (SELECT post_id, unnest(terms) AS term FROM (${typed_documents}))
GROUP BY ALL
