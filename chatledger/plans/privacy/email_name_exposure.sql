WITH texts AS (
    SELECT
        user_id,
        lower(split_part(email, '@', 1)) AS mailbox,
        lower(trim(first_name)) AS given,
        lower(trim(last_name)) AS surname
    FROM current_rows
    WHERE user_id IS NOT NULL
),
shown AS (
    SELECT
        bool_or(length(given) >= 3 AND contains(mailbox, given)) AS given,
        bool_or(length(surname) >= 3 AND contains(mailbox, surname)) AS surname
    FROM texts
    GROUP BY user_id
)
SELECT
    CASE
        WHEN given AND surname THEN 'both_names'
        WHEN given THEN 'first_name'
        WHEN surname THEN 'last_name'
        ELSE 'none'
    END AS exposed,
    count(*) AS user_cnt,
    count(*) / sum(count(*)) OVER () AS share
FROM shown
GROUP BY exposed
