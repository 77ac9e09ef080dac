SELECT
    ['both', 'sender', 'receiver', 'total'][1 + grouping(sender.gender, receiver.gender)] AS grain,
    sender.gender AS sender_gender,
    receiver.gender AS receiver_gender,
    count(*) AS msg_cnt,
    count(DISTINCT sender_id) AS sender_cnt
FROM messages
LEFT JOIN users AS sender ON sender.user_id = sender_id
LEFT JOIN users AS receiver ON receiver.user_id = receiver_id
GROUP BY CUBE (sender.gender, receiver.gender)
