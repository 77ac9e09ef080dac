SELECT
    user_id,
    country,
    CASE
        WHEN user_id IN (SELECT user_id FROM latest_periods WHERE status = 'Active') THEN 'active'
        WHEN user_id IN (SELECT user_id FROM latest_periods) THEN 'lapsed'
        ELSE 'none'
    END AS tier,
    (SELECT count(*) FROM messages WHERE sender_id = user_id) AS sent_cnt,
    (SELECT count(*) FROM messages WHERE receiver_id = user_id) AS received_cnt,
    (
        SELECT count(*)
        FROM (
            SELECT sender_id AS one, receiver_id AS other FROM messages
            UNION
            SELECT receiver_id, sender_id FROM messages
        )
        WHERE one = user_id AND other <> one
    ) AS partner_cnt,
    (SELECT max(created_at) FROM messages WHERE sender_id = user_id) AS last_sent_at
FROM users
