WITH limited AS (
    SELECT
        county_id,
        string_split(county_name, ',')[1] AS state_name,
        CASE WHEN isfinite(white) THEN least(90, greatest(40, white)) END AS clamped
    FROM counties
)
SELECT *, ${shade} AS shade
FROM limited
WINDOW one_map AS (PARTITION BY state_name)
