SELECT
    msg_id, created_at, sender_id, receiver_id, message,
    min(pull_date) OVER (PARTITION BY msg_id) AS first_pull_date,
    pull_date AS last_pull_date
FROM messages
WHERE msg_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY msg_id
    ORDER BY
        pull_date DESC, created_at DESC NULLS LAST, message DESC NULLS LAST,
        sender_id DESC NULLS LAST, receiver_id DESC NULLS LAST
)
