WITH members AS (
    SELECT
        user_id,
        date_trunc('week', signed_up_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users
)
SELECT
    cohort_week,
    ((created_at::DATE - cohort_week) // 7)::INTEGER AS week_no,
    cohort_size,
    count(DISTINCT user_id) AS active_cnt,
    active_cnt / cohort_size AS retention
FROM members JOIN messages ON sender_id = user_id AND created_at >= cohort_week
GROUP BY 1, 2, 3
