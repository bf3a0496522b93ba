SELECT
    row_number() OVER (ORDER BY post_id, post_text NULLS FIRST)::INT AS row_no,
    post_id, post_text
FROM post_docs
QUALIFY row_no <= 15 OR row_no = 535
