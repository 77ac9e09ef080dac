WITH days AS (
    SELECT
        created_at::DATE AS created_at_dt,
        count(*) AS msg_cnt,
        count(replied_at) AS answered_cnt,
        list_sort(list((epoch_us(replied_at) - epoch_us(created_at)) / 1e6)) AS waits
    FROM first_replies
    GROUP BY 1
)
SELECT
    * EXCLUDE (waits),
    waits[(answered_cnt + 1) // 2] AS median_wait_s,
    waits[(9 * answered_cnt + 9) // 10] AS p90_wait_s
FROM days
