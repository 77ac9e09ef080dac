WITH copies (location, run_date) AS (
    VALUES
        ('archive', DATE '2024-04-06'),
        ('archive', DATE '2024-04-07'),
        ('recent', DATE '2024-04-07')
),
kept AS (
    SELECT *
    FROM copies JOIN pulled_users ON pull_day <= run_date
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY location, run_date, user_id)
),
published AS (
    SELECT 'user' AS dataset, location, run_date, 1 AS n FROM kept
    UNION ALL
    SELECT 'user_attributes', location, run_date, 1 FROM kept
    UNION ALL
    SELECT 'user_subscription', location, run_date, subscription_rows FROM kept
    UNION ALL
    SELECT 'msg', location, run_date, 1 FROM copies JOIN pulled_messages ON pull_day <= run_date
)
SELECT dataset, location, strftime(run_date, '%Y%m%d') AS insert_date, sum(n)::BIGINT AS row_cnt
FROM published
GROUP BY ALL
