SELECT user_id, updated_at, first_name, last_name, address, city, country, zip_code, email
FROM current_rows
