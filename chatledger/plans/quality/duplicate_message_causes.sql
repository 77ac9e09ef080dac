SELECT
    msg_id,
    count(*) AS dup_cnt,
    CASE
        WHEN count(DISTINCT (created_at, sender_id, receiver_id)) > 1 THEN 'collision'
        WHEN count(DISTINCT [message]) > 1 THEN 'edit'
        WHEN count(DISTINCT pull_date) > 1 THEN 'redelivery'
        ELSE 'copy'
    END AS cause
FROM messages
WHERE msg_id IS NOT NULL
GROUP BY msg_id
HAVING count(*) > 1
