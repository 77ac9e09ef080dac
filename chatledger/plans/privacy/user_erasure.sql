WITH erased AS (
    SELECT user_id FROM privacy_requests WHERE kind = 'erase'
),
archived AS (
    SELECT 'user' AS dataset, pull_date, id IN (FROM erased) AS goes FROM raw_users
    UNION ALL
    SELECT 'msg', pull_date, sender_id IN (FROM erased) OR receiver_id IN (FROM erased)
    FROM raw_messages
)
SELECT
    dataset,
    pull_date,
    count(*) AS rows_before,
    count(*) FILTER (goes) AS rows_erased,
    count(*) FILTER (goes IS NOT TRUE) AS rows_after
FROM archived
GROUP BY ALL
