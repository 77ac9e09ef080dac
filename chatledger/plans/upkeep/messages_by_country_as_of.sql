WITH countries AS (
    SELECT user_id, updated_at, min(country) AS country FROM versions GROUP BY ALL
)
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    user_id IS NOT NULL AS matched,
    country,
    count(*) AS msg_cnt,
    count(DISTINCT sender_id) AS sender_cnt
FROM messages ASOF LEFT JOIN countries ON sender_id = user_id AND created_at >= updated_at
GROUP BY ALL
