SELECT answer_id, answer, changed FROM overlaid_answers
