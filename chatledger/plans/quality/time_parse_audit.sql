WITH audited (dataset, column_name) AS (
    VALUES
        ('user', 'created_at'), ('user', 'updated_at'), ('user', 'birth_date'),
        ('user_subscription', 'start_date'), ('user_subscription', 'end_date'),
        ('msg', 'created_at')
),
elements AS (
    SELECT * FROM (SELECT unnest(subscription) AS e FROM raw_users) WHERE e IS DISTINCT FROM NULL
),
texts (dataset, column_name, written) AS (
    SELECT 'user', 'created_at', created_at FROM raw_users
    UNION ALL SELECT 'user', 'updated_at', updated_at FROM raw_users
    UNION ALL SELECT 'user', 'birth_date', birth_date FROM raw_users
    UNION ALL SELECT 'user_subscription', 'start_date', e.start_date FROM elements
    UNION ALL SELECT 'user_subscription', 'end_date', e.end_date FROM elements
    UNION ALL SELECT 'msg', 'created_at', created_at FROM raw_messages
),
parsed AS (
    SELECT *, instant(written) AS moment FROM texts
)
SELECT
    dataset,
    column_name,
    count(parsed.dataset) - count(written) AS null_cnt,
    count(written) - count(moment) AS unreadable_cnt,
    count(moment) AS readable_cnt,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM audited LEFT JOIN parsed USING (dataset, column_name)
GROUP BY ALL
