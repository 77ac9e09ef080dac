WITH parsed AS (
    SELECT *, instant(start_date) AS starts, instant(end_date) AS ends, amount(amount) AS price
    FROM subscriptions
    WHERE user_id IS NOT NULL
),
defects (defect, user_id) AS (
    SELECT 'unreadable_start', user_id FROM parsed WHERE start_date IS NOT NULL AND starts IS NULL
    UNION ALL
    SELECT 'unreadable_end', user_id FROM parsed WHERE end_date IS NOT NULL AND ends IS NULL
    UNION ALL
    SELECT 'ends_before_start', user_id FROM parsed WHERE ends < starts
    UNION ALL
    SELECT 'unknown_status', user_id FROM parsed
    WHERE status NOT IN ('Active', 'Inactive', 'Rejected')
    UNION ALL
    SELECT 'unreadable_amount', user_id FROM parsed WHERE amount IS NOT NULL AND price IS NULL
    UNION ALL
    SELECT 'negative_amount', user_id FROM parsed WHERE price < 0
)
SELECT defect, count(*) AS subscription_cnt, count(DISTINCT user_id) AS user_cnt
FROM defects
GROUP BY defect
