SELECT seq_no, post_id, posted_at::DATE AS post_date, payload
FROM (${region_matches})
WHERE region_name = 'peninsula'
