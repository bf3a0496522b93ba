-- The exported posts that lie on the map.
SELECT post_id, lat, lon, day
FROM (${typed_export})
WHERE is_on_map
