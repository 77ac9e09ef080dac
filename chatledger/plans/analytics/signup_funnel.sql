WITH journeys AS (
    SELECT user_id AS member, signed_up_at, min(created_at) AS first_message_at
    FROM users LEFT JOIN messages ON sender_id = user_id AND created_at >= signed_up_at
    WHERE signed_up_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    date_trunc('month', signed_up_at)::DATE AS signup_month,
    count(DISTINCT member) AS signup_cnt,
    count(DISTINCT member) FILTER (first_message_at IS NOT NULL) AS messaged_cnt,
    count(DISTINCT user_id) AS converted_cnt
FROM journeys LEFT JOIN paid_periods ON user_id = member AND start_date >= first_message_at
GROUP BY 1
