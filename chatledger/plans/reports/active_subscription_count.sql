SELECT count(*)::VARCHAR AS actv_sub_cnt FROM subscriptions WHERE status = 'Active'
