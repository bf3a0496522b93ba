-- One row per post and capture region that takes it.
WITH outlines AS (
    SELECT
        *,
        if(lon + lat IS NULL, 'place', 'point') AS matched_by,
        if(
            lon + lat IS NULL,
            flatten(try_cast(document -> '$.place.bounding_box.coordinates' AS DOUBLE[][][])),
            [[lon, lat]]
        ) AS corners
    FROM (${feed_messages})
    WHERE post_id IS NOT NULL
), extents AS (
    SELECT
        *,
        [c[1] FOR c IN corners IF c[1] + c[2] IS NOT NULL] AS lons,
        [c[2] FOR c IN corners IF c[1] + c[2] IS NOT NULL] AS lats
    FROM outlines
)
SELECT extents.*, region_name
FROM extents JOIN (
    VALUES ('town', -3.406054, 40.462477, -3.335267, 40.521660),
        ('metro', -4.6506, 39.8591, -2.9432, 41.2262),
        ('peninsula', -11.949371, 35.650688, 4.354341, 44.144845)
) AS regions (region_name, west, south, east, north)
    ON list_min(lons) <= east AND list_max(lons) >= west
    AND list_min(lats) <= north AND list_max(lats) >= south
