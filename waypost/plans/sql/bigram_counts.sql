-- Every pair of neighbouring cleaned words of the stored posts, with its exact count.
WITH spanish AS (
    SELECT coalesce(list(word), []) AS listed FROM stop_words
    WHERE lang = 'es' AND regexp_full_match(word, '[\pL\pN_]+')
), cut AS (
    SELECT
        regexp_extract_all(lower(post_text), '[\pL\pN_]+|[^\pL\pN_]+') AS pieces,
        (SELECT listed FROM spanish) AS listed
    FROM post_docs
), cleaned AS (
    SELECT regexp_extract_all(
        regexp_replace(
            array_to_string([p FOR p IN pieces IF NOT list_contains(listed, p)], ''),
            '[0-9\pP\pS]', '', 'g'
        ),
        '[^\t-\r\x85\pZ]+'
    ) AS words
    FROM cut
)
SELECT earlier || ' ' || later AS bigram, count(*) AS n_uses
FROM (SELECT unnest(words) AS earlier, unnest(words[2:]) AS later FROM cleaned)
WHERE later IS NOT NULL
GROUP BY bigram
