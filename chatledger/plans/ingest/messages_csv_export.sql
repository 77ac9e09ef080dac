SELECT msg_id, created_at, sender_id, receiver_id, message, pull_date FROM messages
