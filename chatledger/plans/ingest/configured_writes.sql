SELECT
    unnest(['parquet_default', 'csv_default']) AS output_name,
    'written' AS outcome,
    count(*) AS row_cnt,
    count(DISTINCT id) AS msg_id_cnt
FROM raw_messages
WHERE pull_date >= DATE '2024-03-01'
UNION ALL
SELECT unnest(['parquet_append', 'csv_append']), 'written', count(*), count(DISTINCT id)
FROM raw_messages
UNION ALL
SELECT 'unknown_format', 'refused', 0, 0
