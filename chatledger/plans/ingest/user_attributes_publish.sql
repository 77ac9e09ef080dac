SELECT
    user_id, profile.gender AS gender, profile.income AS income, profile.profession AS profession,
    '20240331' AS insert_date, '2024' AS year, '03' AS month, '31' AS day
FROM current_rows
