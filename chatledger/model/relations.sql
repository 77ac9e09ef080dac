-- The shared definitions for DuckDB, stated as plainly as possible and without regard to scale.
WITH versions AS (
    SELECT
        id AS user_id,
        instant(raw.created_at) AS created_at,
        instant(raw.updated_at) AS updated_at,
        instant(raw.birth_date) AS birth_date,
        first_name, last_name, address, city, country, zip_code, email,
        profile, subscription, pull_date
    FROM raw_users AS raw
),
current_rows AS (
    SELECT * FROM versions QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
),
users AS (
    SELECT
        user_id,
        min(country) AS country,
        min(profile.gender) AS gender,
        min(created_at) AS signed_up_at
    FROM current_rows
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
subscriptions AS (
    SELECT
        user_id,
        unnest(if(len(subscription) > 0, subscription, [NULL]), recursive := true)
    FROM current_rows
),
periods AS (
    SELECT
        user_id,
        instant(s.start_date) AS start_date,
        instant(s.end_date) AS end_date,
        status, amount
    FROM subscriptions AS s
),
latest_periods AS (
    SELECT * FROM periods QUALIFY start_date = max(start_date) OVER (PARTITION BY user_id)
),
paid_periods AS (
    SELECT DISTINCT user_id, start_date, coalesce(end_date, TIMESTAMP 'infinity') AS end_date
    FROM periods
    WHERE status = 'Active' AND user_id IS NOT NULL AND start_date IS NOT NULL
),
messages AS (
    SELECT
        id AS msg_id,
        instant(raw.created_at) AS created_at,
        sender_id, receiver_id, message, pull_date
    FROM raw_messages AS raw
),
daily_counts AS (
    SELECT created_at::DATE AS created_at_dt, count(*) AS msg_cnt FROM messages GROUP BY 1
),
lonely AS (
    SELECT user_id FROM current_rows EXCEPT SELECT receiver_id FROM messages
),
freemium AS (
    SELECT user_id FROM latest_periods WHERE status <> 'Active'
    INTERSECT
    SELECT sender_id FROM messages
),
distinct_messages AS (
    SELECT DISTINCT sender_id, receiver_id, created_at
    FROM messages
    WHERE sender_id <> receiver_id AND created_at IS NOT NULL
),
first_replies AS (
    SELECT m.sender_id, m.receiver_id, m.created_at, reply.created_at AS replied_at
    FROM distinct_messages AS m
    ASOF LEFT JOIN distinct_messages AS reply
        ON m.receiver_id = reply.sender_id
        AND m.sender_id = reply.receiver_id
        AND m.created_at < reply.created_at
),
responses AS (
    SELECT
        *,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'unhealthy'
            WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
            WHEN json_type(body) <> 'ARRAY' THEN 'malformed'
            WHEN NOT list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'malformed'
            ELSE 'usable'
        END AS outcome
    FROM api_responses
),
records AS (
    SELECT
        response_id, endpoint, pulled_at::DATE AS pull_day,
        unnest(json_extract(if(outcome = 'usable', body, '[]'), '$[*]')) AS record
    FROM responses
),
user_records AS (
    SELECT
        pull_day,
        record,
        json_id(record, 'id') AS user_id,
        record ->> 'createdAt' AS created_text,
        record ->> 'updatedAt' AS updated_text,
        record ->> 'birthDate' AS birth_text,
        record ->> 'firstName' AS first_name,
        record ->> 'lastName' AS last_name,
        record ->> 'address' AS address,
        record ->> 'city' AS city,
        record ->> 'country' AS country,
        record ->> 'zipCode' AS zip_code,
        record ->> 'email' AS email,
        greatest(json_array_length(record -> 'subscription'), 1) AS subscription_rows
    FROM records
    WHERE endpoint = 'users'
),
pulled_users AS (
    SELECT
        *,
        instant(created_text) AS created_at,
        instant(updated_text) AS updated_at,
        instant(birth_text) AS birth_date
    FROM user_records
),
pulled_messages AS (
    SELECT
        response_id,
        pull_day,
        record,
        json_id(record, 'id') AS msg_id,
        instant(created_text) AS created_at,
        json_id(record, 'senderId') AS sender_id,
        json_id(record, 'receiverId') AS receiver_id,
        record ->> 'message' AS message
    FROM (SELECT *, record ->> 'createdAt' AS created_text FROM records WHERE endpoint = 'messages')
)
