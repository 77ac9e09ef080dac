SELECT created_at_dt, msg_cnt FROM daily_counts ORDER BY msg_cnt DESC, created_at_dt NULLS LAST
