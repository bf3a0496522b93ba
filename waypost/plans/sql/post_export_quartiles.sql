WITH numbers AS (
    SELECT
        column_name,
        CASE WHEN regexp_full_match(value, ${number_pattern})
                AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS number
    FROM post_export UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (latitude, longitude, favs, reposts, followers, friends, listed)
    )
)
SELECT * FROM (${column_quartiles})
