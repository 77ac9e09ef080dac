WITH copies (location, run_date) AS (
    VALUES
        ('archive', DATE '2024-04-06'),
        ('archive', DATE '2024-04-07'),
        ('recent', DATE '2024-04-07')
),
kept AS (
    SELECT *
    FROM copies JOIN pulled_users ON pull_day <= run_date
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY location, run_date, user_id)
),
published AS (
    SELECT
        unnest(['user', 'user_attributes', 'user_en']) AS dataset,
        location, run_date, 1 AS n, [user_id] AS people
    FROM kept
    UNION ALL
    SELECT 'user_subscription', location, run_date, subscription_rows, [user_id] FROM kept
    UNION ALL
    SELECT unnest(['msg', 'msg_en']), location, run_date, 1, [sender_id, receiver_id]
    FROM copies JOIN pulled_messages ON pull_day <= run_date
),
erased AS (SELECT coalesce(list(user_id), []) AS ids FROM privacy_requests WHERE kind = 'erase')
SELECT
    dataset,
    location,
    strftime(run_date, '%Y%m%d') AS insert_date,
    sum(n)::BIGINT AS rows_before,
    sum(if(list_has_any(people, ids), n, 0))::BIGINT AS rows_erased,
    rows_before - rows_erased AS rows_after
FROM published, erased
GROUP BY dataset, location, run_date
