SELECT * EXCLUDE (profile, subscription) FROM current_rows
