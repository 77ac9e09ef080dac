SELECT
    created_at::DATE AS created_at_dt,
    count(*) FILTER ((pull_date - created_at::DATE > 3) IS NOT TRUE) AS msg_cnt,
    count(*) FILTER (pull_date - created_at::DATE > 3) AS late_cnt
FROM messages
GROUP BY 1
