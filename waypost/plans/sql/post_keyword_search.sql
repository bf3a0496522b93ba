SELECT post_id, post_date, lang, post_text, lat AS latitude, lon AS longitude
FROM (${typed_export})
WHERE is_on_map AND regexp_matches(post_text, 'velmi(ra|to)', 'i')
