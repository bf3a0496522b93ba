-- All the values whose quartiles flight_quartiles_approx estimates.
SELECT origin, list(delay) AS delays
FROM (${typed_flights})
WHERE delay IS NOT NULL
GROUP BY origin
