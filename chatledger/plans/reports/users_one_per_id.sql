SELECT
    user_id, updated_at, pull_date, first_name, last_name, address, city, country, zip_code, email,
    count(*) OVER (PARTITION BY user_id) AS version_cnt,
    count(*) OVER (PARTITION BY user_id, updated_at) AS tie_cnt
FROM versions
WHERE user_id IS NOT NULL
QUALIFY updated_at IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY
        updated_at DESC NULLS LAST, pull_date DESC,
        first_name, last_name, address, city, country, zip_code, email
)
