WITH posts AS (${typed_documents})
SELECT post_id, n_terms, positivity, negativity, sentiment FROM (${scored_posts})
