SELECT msg_id, count(*) AS dup_cnt FROM messages GROUP BY msg_id HAVING dup_cnt > 1
