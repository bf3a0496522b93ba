SELECT
    seq_no,
    CASE
        WHEN regexp_full_match(coalesce(payload, ''), '[\t-\r\x85\pZ]*') THEN 'blank'
        WHEN document IS NOT NULL THEN 'notice'
        ELSE 'broken'
    END AS reason,
    payload
FROM (${feed_messages})
WHERE post_id IS NULL
