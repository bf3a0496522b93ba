SELECT
    post_id, seq_no,
    count(*) OVER (PARTITION BY post_id) AS n_deliveries,
    post_text, lang, followers_count
FROM (${feed_messages})
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, seq_no DESC) = 1
