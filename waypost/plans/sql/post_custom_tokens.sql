SELECT post_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM (
    SELECT
        post_id,
        regexp_extract_all(
            regexp_replace(post_text, 'https?://[^\t-\r\x85\pZ]*', ' ', 'g'), '[#@]?[\pL\pN_]+'
        ) AS tokens
    FROM post_docs
)
