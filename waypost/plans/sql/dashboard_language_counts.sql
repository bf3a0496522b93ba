SELECT
    language_name,
    code AS lang,
    count(post.is_located) AS n_posts,
    min(day) AS first_date,
    max(day) AS last_date
FROM (
    VALUES ('Spanish', 'es'), ('English', 'en'), ('Portuguese', 'pt'), ('Danish', 'da'),
        ('French', 'fr'), ('Italian', 'it'), ('German', 'de'), ('Turkish', 'tr'), ('Dutch', 'nl'),
        ('Hungarian', 'hu'), ('Finnish', 'fi'), ('Russian', 'ru'), ('Swedish', 'sv'), ('All', NULL)
) AS menu (language_name, code)
LEFT JOIN (${typed_export}) AS post ON post.is_located AND (post.lang = code OR code IS NULL)
GROUP BY language_name, code
