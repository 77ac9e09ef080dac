WITH runs AS (
    SELECT DISTINCT pull_date AS run_date FROM versions
),
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, user_id, updated_at) AS copy_no
    FROM runs JOIN versions ON pull_date <= run_date
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY run_date, user_id)
)
SELECT
    run_date,
    count(copy_no) AS row_cnt,
    count(*) FILTER (copy_no = 2) AS dup_id_cnt,
    count(copy_no) - count(zip_code) AS null_zip_cnt,
    count(copy_no) - count(city) AS null_city_cnt,
    count(copy_no) - count(address) AS null_addr_cnt,
    count(copy_no) - count(country) AS null_cntry_cnt
FROM runs LEFT JOIN snapshots USING (run_date)
GROUP BY run_date
