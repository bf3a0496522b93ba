SELECT
    measure,
    count(score) AS n_scored,
    count(*) - count(score) AS n_unscored,
    count(*) FILTER (score != 0) AS n_nonzero,
    min(score) AS min_value,
    quantile_cont(score, 0.25) AS q1,
    quantile_cont(score, 0.5) AS median_value,
    avg(score) AS mean_value,
    quantile_cont(score, 0.75) AS q3,
    max(score) AS max_value
FROM (${sentiment_scores})
UNPIVOT INCLUDE NULLS (score FOR measure IN (sentiment, positivity, negativity))
GROUP BY measure
