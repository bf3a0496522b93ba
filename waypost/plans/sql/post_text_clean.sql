WITH lists AS (
    SELECT lang, list(word) AS listed FROM stop_words
    WHERE regexp_full_match(word, '[\pL\pN_]+')
    GROUP BY lang
), cut AS (
    SELECT
        post_id, lang,
        coalesce(lists.listed, []) AS listed,
        regexp_extract_all(
            regexp_replace(lower(translate(post_text, '/@|', '   ')), '[0-9]', '', 'g'),
            '[\pL\pN_]+|[^\pL\pN_]+'
        ) AS pieces
    FROM post_export LEFT JOIN lists USING (lang)
), cut_again AS (
    SELECT
        post_id, lang,
        regexp_extract_all(
            regexp_replace(
                array_to_string([p FOR p IN pieces IF NOT list_contains(listed, p)], ''),
                '[\pP\pS]', '', 'g'
            ),
            '[\pL\pN_]+|[^\pL\pN_]+'
        ) AS pieces
    FROM cut
)
SELECT
    post_id, lang,
    trim(regexp_replace(
        array_to_string([p FOR p IN pieces IF p NOT IN ('https', 'tco', 'com')], ''),
        '[\t-\r\x85\pZ]+', ' ', 'g'
    )) AS clean_text
FROM cut_again
