WITH timed AS (${typed_flights})
SELECT * FROM (${feature_columns})
