WITH active AS (
    SELECT DISTINCT
        sender_id,
        created_at::DATE AS active_day,
        min(created_at::DATE) OVER (PARTITION BY sender_id) AS first_day
    FROM messages
    WHERE sender_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    report_day,
    count(DISTINCT sender_id) FILTER (first_day = report_day) AS new_senders,
    count(DISTINCT sender_id) FILTER (active_day = report_day) AS senders_1d,
    count(DISTINCT sender_id) FILTER (active_day > report_day - 7) AS senders_7d,
    count(DISTINCT sender_id) AS senders_28d
FROM (SELECT DISTINCT active_day AS report_day FROM active)
JOIN active ON active_day BETWEEN report_day - 27 AND report_day
GROUP BY report_day
