SELECT sender_id, receiver_id, created_at, replied_at
FROM first_replies
WHERE replied_at <= created_at + INTERVAL 60 MINUTE
