-- Objects end where the depth of the braces outside strings returns to zero.
WITH tokens AS (
    SELECT seq_no, generate_subscripts(parts, 1) AS place, unnest(parts) AS token
    FROM (
        SELECT seq_no, regexp_extract_all(payload, '(?s)"(?:[^"\\]|\\.)*"|[{}"]|[^{}"]+') AS parts
        FROM post_feed
    )
), depths AS (
    SELECT
        *,
        sum((token = '{')::INT - (token = '}')::INT) OVER (PARTITION BY seq_no ORDER BY place)
            AS depth
    FROM tokens
), objects AS (
    SELECT seq_no, object_no, string_agg(token, '' ORDER BY place) AS payload
    FROM (
        SELECT
            *,
            sum((token = '{' AND depth = 1)::INT) OVER (PARTITION BY seq_no ORDER BY place)::INT
                AS object_no
        FROM depths
        WHERE depth != 0 OR NOT regexp_full_match(token, '[\t-\r\x85\pZ]+')
    )
    GROUP BY ALL
), parsed AS (
    SELECT seq_no, object_no, ${json_object} AS document FROM objects
    QUALIFY count(document) OVER (PARTITION BY seq_no) = count(*) OVER (PARTITION BY seq_no)
)
SELECT
    seq_no, object_no,
    ${json_post_id} AS post_id,
    document ->> 'text' AS post_text,
    document ->> 'lang' AS lang
FROM parsed
WHERE post_id IS NOT NULL
