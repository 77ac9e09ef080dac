WITH RECURSIVE nodes (endpoint, pull_day, path, node) AS (
    SELECT endpoint, pull_day, '', record FROM records
    UNION ALL
    SELECT
        endpoint,
        pull_day,
        nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT
    endpoint,
    path[2:] AS field_path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(node)), 'null')
    END AS json_type,
    count(*) AS value_cnt,
    min(pull_day) AS first_day,
    max(pull_day) AS last_day
FROM nodes
WHERE path <> ''
GROUP BY ALL
