SELECT user_id, start_date, end_date, status, amount FROM latest_periods
