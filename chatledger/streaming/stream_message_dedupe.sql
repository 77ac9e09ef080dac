SELECT DISTINCT msg_id, created_at, sender_id, receiver_id, message FROM messages
