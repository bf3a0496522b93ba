-- Each stored post with its time, its terms and its cleaned words.
SELECT
    *,
    ${posted_at} AS posted_at,
    ${terms} AS terms,
    regexp_extract_all(
        regexp_replace(lower(post_text), '[0-9\pP\pS]', '', 'g'), '[^\t-\r\x85\pZ]+'
    ) AS words
FROM post_docs
