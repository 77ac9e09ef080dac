SELECT
    user_id, created_at, updated_at, birth_date,
    first_name, last_name, address, city, country, zip_code, email,
    email_domain(email) AS email_domain,
    '20240407' AS insert_date, '2024' AS year, '04' AS month, '07' AS day
FROM pulled_users
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
