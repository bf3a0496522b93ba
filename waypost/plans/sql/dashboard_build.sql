SELECT 'where' AS view_name, count(*) AS n_rows, sum(density) AS total, max(density) AS peak
FROM (${post_heatmap})
UNION ALL
SELECT 'when', count(*), sum(n_posts), max(n_posts) FROM (${post_timeline})
UNION ALL
SELECT 'what', count(*), sum(n_uses), max(n_uses) FROM (${top_hashtags})
