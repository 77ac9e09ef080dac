SELECT
    msg_id, created_at, sender_id, receiver_id, message,
    '20240407' AS insert_date, '2024' AS year, '04' AS month, '07' AS day
FROM pulled_messages
