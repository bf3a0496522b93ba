-- The column "timestamp_ms" as a timestamp, if it is an integer within the years 1 to 9999.
epoch_ms(CASE WHEN regexp_full_match(timestamp_ms, ' *[+-]?\d+ *')
        AND try_cast(timestamp_ms AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
    THEN try_cast(timestamp_ms AS BIGINT) END)
