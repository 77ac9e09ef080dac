SELECT
    endpoint,
    min(response_id) AS first_response_id,
    count(*) AS response_cnt,
    (count(*) - 1) * json_array_length(body)::BIGINT AS surplus_record_cnt
FROM responses
WHERE outcome = 'usable'
GROUP BY endpoint, body
HAVING surplus_record_cnt > 0
