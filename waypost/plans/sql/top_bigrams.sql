SELECT *, row_number() OVER (ORDER BY n_uses DESC, bigram)::INT AS bigram_rank
FROM (${bigram_counts})
QUALIFY bigram_rank <= 75
