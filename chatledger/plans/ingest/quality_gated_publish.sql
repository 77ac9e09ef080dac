WITH runs AS (SELECT DISTINCT pulled_at::DATE AS run_date FROM api_responses),
kept AS (
    SELECT *
    FROM runs JOIN pulled_users ON pull_day <= run_date
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY run_date, user_id)
),
elements AS (
    SELECT run_date, record -> 'subscription' -> unnest(range(subscription_rows::BIGINT)) AS element
    FROM kept
),
sent AS (SELECT run_date, msg_id FROM runs JOIN pulled_messages ON pull_day <= run_date),
verdicts AS (
    SELECT
        run_date,
        unnest([
            'null_zip_cnt', 'null_city_cnt', 'null_addr_cnt', 'null_cntry_cnt',
            'null_gendr_cnt', 'null_income_cnt'
        ]) AS name,
        unnest([
            zip_code, city, address, country,
            record ->> '$.profile.gender', record ->> '$.profile.income'
        ]) IS NULL AS is_bad
    FROM kept
    UNION ALL
    SELECT run_date, 'null_subs_amt_cnt', (element ->> 'amount') IS NULL FROM elements
    UNION ALL
    SELECT run_date, 'null_subs_status_cnt', (element ->> 'status') IS NULL FROM elements
    UNION ALL
    SELECT run_date, 'dup_usr_id_cnt', count(*) OVER (PARTITION BY run_date, user_id) > 1 FROM kept
    UNION ALL
    SELECT run_date, 'dup_msg_id_cnt', count(*) OVER (PARTITION BY run_date, msg_id) > 1 FROM sent
),
checks AS (
    SELECT
        run_date,
        unnest([
            'dup_msg_id_cnt', 'dup_usr_id_cnt', 'null_addr_cnt', 'null_city_cnt', 'null_cntry_cnt',
            'null_gendr_cnt', 'null_income_cnt', 'null_subs_amt_cnt', 'null_subs_status_cnt',
            'null_zip_cnt'
        ]) AS name
    FROM runs
),
failures AS (
    SELECT run_date, name
    FROM checks LEFT JOIN verdicts USING (run_date, name)
    GROUP BY run_date, name
    HAVING count(is_bad) = 0
        OR 100 * count_if(is_bad) > if(name LIKE 'dup%', 12, 30) * count(is_bad)
),
attempts AS (
    SELECT
        run_date,
        (SELECT count(*) FROM kept WHERE run_date = runs.run_date) AS user_cnt,
        (SELECT count(*) FROM sent WHERE run_date = runs.run_date) AS msg_cnt,
        list_sort(array(SELECT name FROM failures WHERE run_date = runs.run_date)) AS failed_checks
    FROM runs
)
SELECT
    *,
    len(failed_checks) = 0 AS published,
    strftime(max(if(published, run_date, NULL)) OVER (ORDER BY run_date), '%Y%m%d')
        AS recent_insert_date,
    if(published, msg_cnt, 0) AS archived_msg_cnt
FROM attempts
