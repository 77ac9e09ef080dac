WITH places AS (
    SELECT user_id, updated_at, address, city, country, zip_code
    FROM versions
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, updated_at ORDER BY address, city, country, zip_code
    )
),
moves AS (
    SELECT *, [address, city, country, zip_code] AS place
    FROM places
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY user_id ORDER BY updated_at)
)
SELECT
    user_id,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
    address, city, country, zip_code
FROM moves
