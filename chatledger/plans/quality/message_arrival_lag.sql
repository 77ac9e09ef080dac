WITH lags AS (
    SELECT (pull_date - created_at::DATE)::INTEGER AS lag_days FROM messages
),
shares AS (
    SELECT lag_days, cume_dist() OVER (ORDER BY lag_days) AS share
    FROM lags
    WHERE lag_days IS NOT NULL
    UNION ALL
    SELECT lag_days, NULL FROM lags WHERE lag_days IS NULL
)
SELECT lag_days, count(*) AS row_cnt, max(share) AS cumulative_share FROM shares GROUP BY lag_days
