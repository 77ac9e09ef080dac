SELECT
    user_id,
    count(*) AS version_cnt,
    min(pull_date) AS first_pull_date,
    max(pull_date) AS last_pull_date
FROM versions
ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
