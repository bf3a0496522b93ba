-- Each message with its JSON object and its fields. post_id is set exactly for the posts.
WITH fields AS (
    SELECT
        *,
        ${json_post_id} AS post_id,
        document ->> 'text' AS post_text,
        document ->> 'lang' AS lang,
        document ->> 'timestamp_ms' AS timestamp_ms,
        try_cast(document ->> '$.user.id' AS BIGINT) AS user_id,
        try_cast(document ->> '$.user.followers_count' AS BIGINT) AS followers_count,
        try_cast(document ->> '$.coordinates.coordinates[0]' AS DOUBLE) AS lon,
        try_cast(document ->> '$.coordinates.coordinates[1]' AS DOUBLE) AS lat
    FROM (SELECT *, ${json_object} AS document FROM post_feed)
)
SELECT *, CASE WHEN post_id IS NOT NULL THEN ${posted_at} END AS posted_at
FROM fields
