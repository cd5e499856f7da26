SELECT response_id, survey_id, unique_identifier, last_edit, coalesce((
    SELECT list({'question': question, 'answer': answer} ORDER BY answer_id)
    FROM overlaid_answers a WHERE a.response_id = r.response_id AND a.deleted IS NOT TRUE
), []) AS answers
FROM live_responses r
