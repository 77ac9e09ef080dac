WITH offered AS (
    SELECT user_id, updated_at, last_name, email, city, country FROM current_rows
    UNION
    SELECT user_id, updated_at, last_name, email, city, country FROM pulled_users
),
stored_before AS (
    SELECT DISTINCT user_id, updated_at AS stored_at FROM current_rows
)
SELECT
    offered.*,
    CASE
        WHEN stored_at IS NULL THEN 'inserted'
        WHEN updated_at > stored_at THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM offered LEFT JOIN stored_before USING (user_id)
WHERE user_id IS NOT NULL
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
