WITH samples AS (SELECT epoch_ms(posted_at)::DOUBLE AS v FROM (${typed_documents}))
SELECT bin, centre AS centre_ms, n_posts FROM (${centred_bins})
