WITH windowed AS (
    SELECT
        sender_id,
        receiver_id,
        time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM messages
    WHERE sender_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    sender_id,
    window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS msg_cnt,
    count(DISTINCT receiver_id) AS receiver_cnt
FROM windowed
GROUP BY sender_id, window_start
HAVING msg_cnt >= 20
