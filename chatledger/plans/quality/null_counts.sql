WITH cells AS (
    SELECT
        'user' AS dataset,
        unnest(['zip_code', 'city', 'address', 'country']) AS column_name,
        unnest([count(zip_code), count(city), count(address), count(country)]) AS filled,
        count(*) AS row_cnt
    FROM current_rows
    UNION ALL
    SELECT
        'user_attributes',
        unnest(['gender', 'income']),
        unnest([count(profile.gender), count(profile.income)]),
        count(*)
    FROM current_rows
    UNION ALL
    SELECT
        'user_subscription',
        unnest(['amount', 'status']),
        unnest([count(amount), count(status)]),
        count(*)
    FROM subscriptions
)
SELECT dataset, column_name, row_cnt, row_cnt - filled AS null_cnt FROM cells
