WITH snapshots AS (
    SELECT *
    FROM versions JOIN (VALUES (DATE '2024-02-29'), (DATE '2024-03-31')) AS runs (run_date)
        ON pull_date <= run_date
    WHERE user_id IS NOT NULL
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY run_date, user_id)
),
cells AS (
    SELECT DISTINCT
        run_date, user_id, updated_at,
        unnest(
            ['address', 'city', 'country', 'email', 'first_name', 'last_name', 'zip_code']
        ) AS name,
        unnest([address, city, country, email, first_name, last_name, zip_code]) AS cell
    FROM snapshots
),
value_sets AS (
    SELECT run_date, user_id, updated_at, name, list(cell ORDER BY cell) AS cells
    FROM cells
    GROUP BY ALL
)
SELECT
    later.user_id,
    if(earlier.updated_at IS NULL, 'added', 'changed') AS change_type,
    string_agg(earlier.name, ',' ORDER BY earlier.name) AS changed_columns,
    earlier.updated_at AS old_updated_at,
    later.updated_at AS new_updated_at
FROM value_sets AS later
LEFT JOIN value_sets AS earlier
    ON earlier.user_id = later.user_id AND earlier.name = later.name
    AND earlier.run_date = DATE '2024-02-29'
WHERE later.run_date = DATE '2024-03-31' AND later.cells IS DISTINCT FROM earlier.cells
GROUP BY later.user_id, earlier.updated_at, later.updated_at
