-- The terms of the column "post_text".
regexp_extract_all(lower(coalesce(post_text, '')), '[^\t-\r\x85\pZ]{3,}')
