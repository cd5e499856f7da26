SELECT * REPLACE (
    if(response_id IN (SELECT response_id FROM expired_responses), true, deleted) AS deleted
)
FROM response_answers
