SELECT user_id, min(pull_date) AS known_since
FROM versions ANTI JOIN messages ON receiver_id = user_id
WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY user_id
