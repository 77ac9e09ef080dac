WITH sent AS (
    SELECT
        sender_id,
        created_at,
        NOT EXISTS (
            FROM paid_periods
            WHERE user_id = sender_id AND start_date <= created_at AND created_at < end_date
        ) AS unpaid
    FROM messages
    WHERE created_at IS NOT NULL AND sender_id IN (SELECT user_id FROM users)
)
SELECT
    sender_id AS user_id,
    count(*) AS sent_cnt,
    count(*) FILTER (unpaid) AS unpaid_cnt,
    min(created_at) FILTER (unpaid) AS first_unpaid_at,
    max(created_at) FILTER (unpaid) AS last_unpaid_at
FROM sent
GROUP BY sender_id
HAVING unpaid_cnt > 0
