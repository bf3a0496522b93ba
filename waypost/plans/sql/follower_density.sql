WITH samples AS (SELECT 0 AS grp, author.followers_count::DOUBLE AS v FROM post_docs)
SELECT point_no, x, density, bandwidth FROM (${density_curves})
