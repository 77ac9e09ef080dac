WITH real_periods AS (
    SELECT * FROM paid_periods WHERE start_date < end_date
),
openings AS (
    SELECT DISTINCT user_id, start_date AS span_start
    FROM real_periods AS p
    WHERE NOT EXISTS (
        FROM real_periods AS earlier
        WHERE earlier.user_id = p.user_id
            AND earlier.start_date < p.start_date AND p.start_date <= earlier.end_date
    )
)
SELECT
    p.user_id,
    span_start,
    nullif(max(end_date), TIMESTAMP 'infinity') AS span_end,
    count(*) AS period_cnt
FROM real_periods AS p
ASOF JOIN openings ON p.user_id = openings.user_id AND start_date >= span_start
GROUP BY p.user_id, span_start
