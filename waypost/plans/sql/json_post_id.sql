-- The top-level id of the column "document", if that is an integer.
CASE WHEN json_type(document, '$.id') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(document ->> 'id' AS BIGINT) END
