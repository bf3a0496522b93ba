SELECT
    origin_state, dest_state,
    count(*) AS n_flights,
    min(delay) AS min_delay,
    avg(delay) AS mean_delay,
    max(delay) AS max_delay,
    CASE WHEN isfinite(corr(delay, int_dep_delay))
        THEN corr(delay, int_dep_delay) END AS correlation
FROM (${placed_flights})
GROUP BY origin_state, dest_state
