SELECT
    created_at::DATE AS created_at_dt,
    count(*) FILTER (pull_date < DATE '2024-03-25') AS old_cnt,
    count(*) FILTER (pull_date >= DATE '2024-03-25') AS added_cnt,
    count(*) AS msg_cnt,
    old_cnt > 0 AND added_cnt > 0 AS restated
FROM messages
GROUP BY 1
