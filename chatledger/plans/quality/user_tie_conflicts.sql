WITH cells AS (
    SELECT DISTINCT
        user_id,
        unnest([
            'first_name', 'last_name', 'address', 'city', 'country', 'zip_code', 'email',
            'gender', 'income'
        ]) AS column_name,
        unnest([
            first_name, last_name, address, city, country, zip_code, email,
            profile.gender, profile.income
        ]) AS cell
    FROM current_rows
    WHERE user_id IS NOT NULL
)
SELECT
    user_id,
    column_name,
    count(*) AS value_cnt,
    bool_or(cell IS NULL) AS has_null,
    min(cell) AS min_value,
    max(cell) AS max_value
FROM cells
GROUP BY user_id, column_name
HAVING value_cnt > 1
