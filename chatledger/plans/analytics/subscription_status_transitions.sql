WITH steps AS (
    SELECT DISTINCT user_id, start_date, status
    FROM periods
    WHERE user_id IS NOT NULL AND start_date IS NOT NULL AND status IS NOT NULL
),
transitions AS (
    SELECT
        user_id,
        status AS from_status,
        lead(status) OVER (PARTITION BY user_id ORDER BY start_date, status) AS to_status
    FROM steps
)
SELECT
    from_status,
    to_status,
    count(*) AS transition_cnt,
    count(DISTINCT user_id) AS user_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM transitions
GROUP BY from_status, to_status
