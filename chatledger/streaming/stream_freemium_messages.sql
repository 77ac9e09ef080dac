SELECT
    user_id,
    count(*) AS msg_cnt,
    min(created_at) AS first_sent_at,
    max(created_at) AS last_sent_at
FROM freemium JOIN messages ON sender_id = user_id
GROUP BY user_id
