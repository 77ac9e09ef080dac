WITH days AS (
    SELECT DATE '2023-12-31' + unnest(range(92))::INTEGER AS report_day
),
today AS (
    SELECT DISTINCT report_day, user_id, true AS pays
    FROM days JOIN paid_periods ON start_date <= report_day AND report_day < end_date
),
yesterday AS (
    SELECT report_day + 1 AS report_day, user_id, true AS paid FROM today
)
SELECT
    report_day,
    count(pays) AS subscriber_cnt,
    count(pays) FILTER (paid IS NULL) AS gained_cnt,
    count(paid) FILTER (pays IS NULL) AS lost_cnt
FROM days LEFT JOIN (FROM today FULL JOIN yesterday USING (report_day, user_id)) USING (report_day)
WHERE report_day >= DATE '2024-01-01'
GROUP BY report_day
