SELECT
    user_id,
    (SELECT count(*) FROM raw_users WHERE id = user_id) AS version_cnt,
    (SELECT count(*) FROM raw_messages WHERE sender_id = user_id) AS sent_cnt,
    (SELECT count(*) FROM raw_messages WHERE receiver_id = user_id) AS received_cnt,
    list_sort(list_distinct(array(SELECT email FROM raw_users WHERE id = user_id))) AS emails,
    list_sort(
        list_distinct(array(SELECT id FROM raw_messages WHERE sender_id = user_id))
    ) AS sent_ids
FROM (SELECT DISTINCT user_id FROM privacy_requests WHERE kind = 'export' AND user_id IS NOT NULL)
