-- The nodes of density_grid that a map shows, with their colour intensities.
SELECT
    *,
    (density - min(density) OVER one_map)
        / nullif(max(density) OVER one_map - min(density) OVER one_map, 0) AS intensity
FROM (${density_grid})
WHERE density >= 0.001
WINDOW one_map AS (PARTITION BY grp)
