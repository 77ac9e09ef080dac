WITH digested AS (
    SELECT page_id, coalesce(html, '') AS payload,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * n + 1:5 * n + 5])::INT + 1]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = last_id, 'response', 'revisit') AS record_type,
    nullif(last_id, page_id) AS refers_to
FROM digested
