SELECT user_id, count(*) AS dup_cnt FROM current_rows GROUP BY user_id HAVING dup_cnt > 1
