SELECT posted_at AS post_minute, day AS post_date, count(*) AS n_posts
FROM (${typed_export})
WHERE is_located AND posted_at IS NOT NULL AND day BETWEEN '2016-04-14' AND '2016-04-22'
GROUP BY posted_at, day
