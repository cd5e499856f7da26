SELECT answer_id, answer, capture_id, changed FROM overlaid_answers WHERE capture_id IS NOT NULL
