SELECT user_id FROM lonely
