SELECT * EXCLUDE (pull_day, record), strftime(pull_day, '%Y%m%d') AS insert_date
FROM pulled_messages
