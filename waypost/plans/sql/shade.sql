-- The shade of the column "clamped" among the rows of the window "one_map".
CASE
    WHEN clamped IS NULL THEN NULL
    WHEN min(clamped) OVER one_map = max(clamped) OVER one_map THEN 1
    ELSE greatest(1, ceil(
        100 * (clamped - min(clamped) OVER one_map)
        / (max(clamped) OVER one_map - min(clamped) OVER one_map) - 1e-9
    ))::INT
END
