SELECT
    least(sender_id, receiver_id) AS user_a,
    greatest(sender_id, receiver_id) AS user_b,
    count(*) FILTER (sender_id < receiver_id) AS a_to_b_cnt,
    count(*) FILTER (sender_id > receiver_id) AS b_to_a_cnt,
    a_to_b_cnt > 0 AND b_to_a_cnt > 0 AS mutual,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    first(sender_id ORDER BY created_at, sender_id) FILTER (created_at IS NOT NULL) AS opener_id
FROM messages
WHERE sender_id <> receiver_id
GROUP BY 1, 2
