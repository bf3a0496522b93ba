SELECT region_name, matched_by, count(*) AS n_posts FROM (${region_matches}) GROUP BY ALL
