SELECT user_id FROM freemium
