SELECT email_domain(email) AS email_domain, count(*) AS row_cnt, count(DISTINCT user_id) AS user_cnt
FROM current_rows
GROUP BY 1
