-- The labelled flights with the city and state of both ends.
SELECT
    flight.*,
    leaves.city AS origin_city, leaves.state_code AS origin_state,
    arrives.city AS dest_city, arrives.state_code AS dest_state
FROM (${typed_flights}) AS flight
LEFT JOIN airports AS leaves ON flight.origin = leaves.iata
LEFT JOIN airports AS arrives ON flight.dest = arrives.iata
WHERE delay IS NOT NULL
