WITH judged AS (
    SELECT
        pull_date,
        CASE
            WHEN msg_id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY msg_id) > 1 THEN 'duplicate_id'
            WHEN created_at IS NULL THEN 'bad_time'
            WHEN sender.user_id IS NULL THEN 'unknown_sender'
            WHEN receiver.user_id IS NULL THEN 'unknown_receiver'
            ELSE 'accepted'
        END AS verdict
    FROM messages
    LEFT JOIN users AS sender ON sender.user_id = sender_id
    LEFT JOIN users AS receiver ON receiver.user_id = receiver_id
)
SELECT pull_date, verdict, count(*) AS row_cnt FROM judged GROUP BY ALL
