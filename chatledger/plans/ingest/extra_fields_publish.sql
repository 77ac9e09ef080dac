WITH runs (run_date, has_extras) AS (
    VALUES (DATE '2024-04-05', false), (DATE '2024-04-07', true)
),
archived AS (
    (
        SELECT
            'user' AS dataset, run_date, user_id AS record_id, if(has_extras, record, NULL) AS kept
        FROM runs JOIN pulled_users ON pull_day <= run_date
        QUALIFY updated_at = max(updated_at) OVER (PARTITION BY run_date, user_id)
    )
    UNION ALL
    SELECT 'msg', run_date, msg_id, if(has_extras, record, NULL)
    FROM runs JOIN pulled_messages ON pull_day <= run_date
),
text_types AS (SELECT ['VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'] AS texts)
SELECT
    dataset,
    strftime(run_date, '%Y%m%d') AS insert_date,
    record_id,
    if(json_type(kept, '$.appVersion') IN texts, kept ->> '$.appVersion', NULL) AS app_version,
    if(json_type(kept, '$.verified') = 'BOOLEAN', (kept ->> '$.verified') = 'true', NULL)
        AS verified,
    if(json_type(kept, '$.device.kind') IN texts, kept ->> '$.device.kind', NULL) AS device_kind,
    json_id(kept, '$.device.build') AS device_build
FROM archived, text_types
