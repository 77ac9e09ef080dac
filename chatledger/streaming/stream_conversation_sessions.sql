WITH gaps AS (
    SELECT
        least(sender_id, receiver_id) AS user_a,
        greatest(sender_id, receiver_id) AS user_b,
        sender_id,
        created_at,
        lag(created_at) OVER (PARTITION BY user_a, user_b ORDER BY created_at) AS previous_at
    FROM messages
    WHERE sender_id <> receiver_id AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (created_at > previous_at + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_a, user_b ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT
    user_a,
    user_b,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    count(*) AS msg_cnt,
    count(DISTINCT sender_id) = 2 AS mutual
FROM numbered
GROUP BY user_a, user_b, session_no
