SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, user_id)::INTEGER AS rank_no,
    user_id,
    count(*) AS sent_cnt,
    count(DISTINCT receiver_id) AS receiver_cnt
FROM users JOIN messages ON sender_id = user_id
GROUP BY country, user_id
QUALIFY rank_no <= 10
