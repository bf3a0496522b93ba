WITH samples AS (SELECT author.friends_count::DOUBLE AS v FROM post_docs)
SELECT * FROM (${centred_bins})
