-- The column "payload" as JSON, if it is exactly one object between optional white space.
try_cast(
    nullif(regexp_extract(payload, '(?s)^[\t-\r\x85\pZ]*(\{.*\})[\t-\r\x85\pZ]*$', 1), '') AS JSON
)
