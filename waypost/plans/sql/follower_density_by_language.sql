-- The exact curves that follower_density_approx approximates.
WITH samples AS (SELECT lang AS grp, author.followers_count::DOUBLE AS v FROM post_docs)
SELECT grp AS lang, point_no, x, n_values, bandwidth, density FROM (${density_curves})
