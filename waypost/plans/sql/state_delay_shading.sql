WITH states AS (
    SELECT
        origin_state AS state_code,
        count(*) AS n_flights,
        avg(delay) AS mean_delay,
        least(100, greatest(0, mean_delay)) AS clamped
    FROM (${placed_flights})
    WHERE origin_state != 'NA'
    GROUP BY origin_state
)
SELECT state_code, n_flights, mean_delay, ${shade} AS shade
FROM states
WINDOW one_map AS ()
