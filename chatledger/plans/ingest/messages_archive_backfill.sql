SELECT
    strftime(pull_date, '%Y%m%d') AS insert_date,
    strftime(pull_date, '%Y') AS year,
    strftime(pull_date, '%m') AS month,
    strftime(pull_date, '%d') AS day,
    count(*) AS row_cnt,
    count(DISTINCT msg_id) AS msg_id_cnt,
    min(created_at) AS first_created_at,
    max(created_at) AS last_created_at
FROM messages
GROUP BY pull_date
