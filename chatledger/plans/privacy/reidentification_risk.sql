WITH look_alikes AS (
    SELECT count(DISTINCT user_id) AS group_size
    FROM current_rows
    WHERE user_id IS NOT NULL
    GROUP BY country, zip_code, year(birth_date)
),
sizes AS (
    SELECT group_size, count(*) AS group_cnt, group_size * count(*) AS member_cnt
    FROM look_alikes
    GROUP BY group_size
)
SELECT *, sum(member_cnt) OVER (ORDER BY group_size) / sum(member_cnt) OVER () AS cumulative_share
FROM sizes
