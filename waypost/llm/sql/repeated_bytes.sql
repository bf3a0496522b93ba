-- Per document: the bytes that a 100-byte string with an earlier start covers, and the rest's digest.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
),
bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS string
    FROM bytes
),
repeats AS (
    SELECT doc_id, place, byte,
        length(string) = 200
            AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS is_repeat
    FROM strings
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM repeats
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, n_bytes,
    count(*) FILTER (WHERE gone) AS n_removed,
    count(*) FILTER (WHERE opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (WHERE NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
