WITH objects AS (
    SELECT line_id, json_text, if(json_valid(json_text), json_text, 'null')::JSON AS record
    FROM user_lines
),
judged AS (
    SELECT
        line_id,
        record,
        CASE
            WHEN regexp_full_match(coalesce(json_text, ''), '\s*') THEN 'blank'
            WHEN json_type(record) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(record -> 'id') <> 'NULL' AND json_id(record, 'id') IS NULL
                OR json_type(record -> 'profile') NOT IN ('OBJECT', 'NULL')
                OR json_type(record -> 'subscription') NOT IN ('ARRAY', 'NULL')
                OR NOT list_has_all(['OBJECT', 'NULL'], json_type(record, '$.subscription[*]'))
                THEN 'wrong_type'
            ELSE 'ok'
        END AS outcome
    FROM objects
),
accepted AS (
    SELECT line_id, record, record ->> 'updatedAt' AS updated_text FROM judged WHERE outcome = 'ok'
)
SELECT
    line_id,
    outcome,
    json_id(accepted.record, 'id') AS user_id,
    instant(updated_text) AS updated_at,
    accepted.record ->> 'zipCode' AS zip_code,
    accepted.record ->> 'email' AS email,
    accepted.record ->> '$.profile.income' AS income,
    CASE
        WHEN json_type(accepted.record -> 'subscription') = 'ARRAY'
        THEN json_array_length(accepted.record -> 'subscription')::INTEGER
    END AS subscription_cnt
FROM judged LEFT JOIN accepted USING (line_id)
