SELECT post_id, generate_subscripts(hashtags, 1)::INT AS tag_no, unnest(hashtags) AS hashtag
FROM (${typed_export})
