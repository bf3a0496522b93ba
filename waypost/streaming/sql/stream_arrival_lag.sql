SELECT
    date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) AS n_messages,
    count(post_id) AS n_posts,
    count(*) FILTER (lag_ms > 60000) AS n_late,
    max(lag_ms) AS max_lag_ms
FROM (
    SELECT *, floor(epoch_us(received_at) / 1000)::BIGINT - epoch_ms(posted_at) AS lag_ms
    FROM (${feed_messages})
)
GROUP BY ALL
