SELECT
    endpoint,
    pulled_at::DATE AS pull_day,
    outcome,
    count(*) AS response_cnt,
    sum(json_array_length(if(outcome = 'usable', body, '[]')))::BIGINT AS record_cnt
FROM responses
GROUP BY ALL
