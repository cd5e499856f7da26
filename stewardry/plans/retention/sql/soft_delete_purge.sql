WITH due_surveys AS (
    SELECT object_id FROM content_objects
    WHERE kind = 'survey' AND deleted AND deleted_date < TIMESTAMP '2024-05-02'
),
removed AS (
    SELECT *, deleted AND deleted_date < TIMESTAMP '2024-05-02' AS due,
           (SELECT count(*) FROM response_answers a WHERE a.response_id = r.response_id) AS answers
    FROM responses r WHERE due OR survey_id IN (FROM due_surveys)
)
SELECT 'response' AS entity, response_id AS entity_id, if(due, 'due', 'parent') AS reason,
       answers AS answers_removed
FROM removed
UNION ALL
SELECT 'survey', object_id, 'due',
       (SELECT coalesce(sum(answers), 0)::BIGINT FROM removed WHERE survey_id = object_id)
FROM due_surveys
