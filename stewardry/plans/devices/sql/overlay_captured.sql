SELECT * EXCLUDE (capture_id) FROM overlaid_answers
