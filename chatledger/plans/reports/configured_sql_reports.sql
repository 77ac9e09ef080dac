SELECT
    'msgs_sent_per_day' AS report,
    created_at_dt AS report_day,
    NULL::BIGINT AS user_id,
    msg_cnt AS n
FROM daily_counts
UNION ALL
SELECT 'lonely_users', NULL, user_id, NULL FROM lonely
UNION ALL
SELECT 'active_sub_cnt', NULL, NULL, count(*) FROM subscriptions WHERE status = 'Active'
UNION ALL
SELECT 'freemium_users', NULL, user_id, NULL FROM freemium
