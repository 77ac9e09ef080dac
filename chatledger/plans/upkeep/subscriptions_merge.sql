WITH deliveries AS (
    SELECT 'before' AS state, * FROM versions WHERE pull_date < DATE '2024-03-01'
    UNION ALL
    SELECT 'after', * FROM versions
),
kept AS (
    SELECT * FROM deliveries
    WHERE user_id IS NOT NULL
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY state, user_id)
)
SELECT
    user_id, e.start_date AS start_date, e.end_date AS end_date,
    e.status AS status, e.amount AS amount,
    CASE
        WHEN bool_and(state = 'before') THEN 'deleted'
        WHEN bool_and(state = 'after') THEN 'inserted'
        ELSE 'kept'
    END AS merge_action
FROM (SELECT state, user_id, unnest(subscription) AS e FROM kept)
WHERE e IS DISTINCT FROM NULL
GROUP BY ALL
