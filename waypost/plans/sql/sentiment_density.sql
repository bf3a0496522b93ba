WITH samples AS (
    SELECT grp, v
    FROM (${sentiment_scores}) UNPIVOT (v FOR grp IN (sentiment, positivity, negativity))
)
SELECT grp AS measure, point_no, x, density, bandwidth FROM (${density_curves})
