WITH parties AS (
    SELECT sender_id AS user_id, true AS sent, pull_date FROM messages
    UNION ALL
    SELECT receiver_id, false, pull_date FROM messages
)
SELECT
    user_id,
    if(user_id IN (SELECT id FROM raw_users), 'no_valid_version', 'never_seen') AS reason,
    count(*) FILTER (sent) AS sent_cnt,
    count(*) FILTER (NOT sent) AS received_cnt,
    min(pull_date) AS first_pull_date,
    max(pull_date) AS last_pull_date
FROM parties ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
