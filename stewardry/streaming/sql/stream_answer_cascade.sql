SELECT answer_id, a.response_id,
       CASE WHEN r.response_id IS NULL THEN 'orphan'
            WHEN a.deleted THEN 'already_deleted'
            WHEN r.deleted OR last_edit < TIMESTAMP '2023-01-01' THEN 'flagged'
            ELSE 'live' END AS outcome,
       if(outcome = 'flagged', true, a.deleted) AS deleted
FROM response_answers a LEFT JOIN responses r ON a.response_id = r.response_id
