WITH shares AS (
    SELECT
        county_id,
        unnest(['Percent White', 'Percent Black', 'Percent Hispanic', 'Percent Asian']) AS measure,
        unnest([white, black, hispanic, asian]) AS share
    FROM counties
), limited AS (
    SELECT
        county_id, measure,
        CASE WHEN isfinite(share) THEN least(100, greatest(0, share)) END AS clamped
    FROM shares
)
SELECT *, ${shade} AS shade
FROM limited
WINDOW one_map AS (PARTITION BY measure)
