WITH kept AS (
    SELECT * FROM pulled_users QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
),
sizes (dataset, is_encrypted, row_cnt) AS (
    SELECT 'user', true, count(*) FROM kept
    UNION ALL
    SELECT 'user_attributes', false, count(*) FROM kept
    UNION ALL
    SELECT 'user_subscription', false, coalesce(sum(subscription_rows), 0)::BIGINT FROM kept
    UNION ALL
    SELECT 'msg', true, count(*) FROM pulled_messages
)
SELECT
    dataset,
    unnest(
        ['recent', 'archive'] || if(is_encrypted, ['encrypted_recent', 'encrypted_archive'], [])
    ) AS copy,
    row_cnt,
    true AS matches_recent
FROM sizes
