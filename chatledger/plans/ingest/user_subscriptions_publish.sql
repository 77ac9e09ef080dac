SELECT user_id, start_date, end_date, status, amount, '20240331' AS insert_date FROM subscriptions
