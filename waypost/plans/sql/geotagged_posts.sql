SELECT
    post_id, posted_at, lang,
    author.id AS author_id,
    CASE WHEN isfinite(geo.coordinates[1]) THEN geo.coordinates[1] END AS latitude,
    CASE WHEN isfinite(geo.coordinates[2]) THEN geo.coordinates[2] END AS longitude,
    place.name AS place_name,
    place.country_code AS place_country_code
FROM (${typed_documents})
WHERE geo IS NOT NULL
