WITH days AS (
    SELECT *, row_number() OVER (ORDER BY msg_cnt DESC, created_at_dt NULLS LAST) AS row_no
    FROM daily_counts
),
lonely_ids AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id NULLS LAST) AS row_no FROM lonely
),
active AS (
    SELECT count(*) AS n, 1::BIGINT AS row_no FROM subscriptions WHERE status = 'Active'
),
freemium_ids AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id NULLS LAST) AS row_no FROM freemium
)
SELECT
    row_no,
    concat(msg_cnt) AS msg_cnt,
    concat(created_at_dt) AS created_at_dt,
    concat(lonely_ids.user_id) AS lonely_usr_id,
    concat(active.n) AS actv_sub_cnt,
    concat(freemium_ids.user_id) AS freemium_user_id
FROM days
FULL JOIN lonely_ids USING (row_no)
FULL JOIN active USING (row_no)
FULL JOIN freemium_ids USING (row_no)
