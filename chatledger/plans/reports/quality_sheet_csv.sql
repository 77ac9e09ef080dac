WITH user_nulls AS (
    SELECT
        1::BIGINT AS row_no,
        count(*) - count(zip_code) AS zip_code,
        count(*) - count(city) AS city,
        count(*) - count(address) AS address,
        count(*) - count(country) AS country,
        count(*) - count(profile.gender) AS gender,
        count(*) - count(profile.income) AS income
    FROM current_rows
),
subscription_nulls AS (
    SELECT
        1::BIGINT AS row_no,
        count(*) - count(amount) AS amount,
        count(*) - count(status) AS status
    FROM subscriptions
),
repeated_messages AS (
    SELECT msg_id, count(*) AS n, row_number() OVER (ORDER BY msg_id NULLS LAST) AS row_no
    FROM messages GROUP BY msg_id HAVING n > 1
),
repeated_users AS (
    SELECT user_id, count(*) AS n, row_number() OVER (ORDER BY user_id NULLS LAST) AS row_no
    FROM current_rows GROUP BY user_id HAVING n > 1
)
SELECT
    row_no,
    concat(zip_code) AS null_zip_cnt,
    concat(msg_id) AS msg_id,
    concat(repeated_messages.n) AS dup_msg_id_cnt,
    concat(user_id) AS user_id,
    concat(repeated_users.n) AS dup_usr_id_cnt,
    concat(gender) AS null_gendr_cnt,
    concat(income) AS null_income_cnt,
    concat(amount) AS null_subs_amt_cnt,
    concat(status) AS null_subs_status_cnt,
    concat(city) AS null_city_cnt,
    concat(address) AS null_addr_cnt,
    concat(country) AS null_cntry_cnt
FROM user_nulls
FULL JOIN subscription_nulls USING (row_no)
FULL JOIN repeated_messages USING (row_no)
FULL JOIN repeated_users USING (row_no)
