-- Each exported post with what can be read from its text: lat, lon, day and posted_at.
SELECT
    *,
    CASE WHEN regexp_full_match(latitude, ${number_pattern})
            AND isfinite(try_cast(latitude AS DOUBLE))
        THEN try_cast(latitude AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, ${number_pattern})
            AND isfinite(try_cast(longitude AS DOUBLE))
        THEN try_cast(longitude AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(post_date, ' *\d{4}-\d\d-\d\d *') AND trim(post_date) >= '0001'
        THEN try_cast(post_date AS DATE) END AS day,
    CASE WHEN regexp_full_match(post_hour, ' *([01]?\d|2[0-3]):[0-5]\d *')
        THEN day + try_cast(trim(post_hour) || ':00' AS TIME) END AS posted_at,
    lat IS NOT NULL AND lon IS NOT NULL AS is_located,
    lat > 35 AND lat < 44 AND lon > -12 AND lon < 7 AS is_on_map,
    lang IN ('es', 'en', 'pt', 'da', 'fr', 'it', 'de', 'tr', 'nl', 'hu', 'fi', 'ru', 'sv')
        AS is_offered,
    regexp_extract_all(post_text, '#[\pL\pN_]+') AS hashtags
FROM post_export
