WITH sales AS (
    SELECT
        user_id,
        country,
        date_trunc('month', instant(start_date))::DATE AS month_start,
        amount(amount) AS price
    FROM (SELECT DISTINCT * FROM subscriptions WHERE status = 'Active') JOIN users USING (user_id)
)
SELECT
    CASE grouping(month_start, country)
        WHEN 0 THEN 'month_country' WHEN 1 THEN 'month' ELSE 'total'
    END AS grain,
    month_start,
    country,
    count(*) AS sale_cnt,
    count(DISTINCT user_id) AS payer_cnt,
    sum(price)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ROLLUP (month_start, country)
