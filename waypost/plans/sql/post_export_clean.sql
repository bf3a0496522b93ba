SELECT
    nullif(post_date, 'NA') AS post_date,
    nullif(post_hour, 'NA') AS post_hour,
    nullif(post_text, 'NA') AS post_text,
    lat AS latitude,
    lon AS longitude,
    nullif(lang, 'NA') AS lang
FROM (${typed_export})
WHERE is_located
