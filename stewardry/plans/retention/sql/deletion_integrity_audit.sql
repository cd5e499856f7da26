WITH surveys AS (SELECT object_id AS survey_id, deleted FROM content_objects WHERE kind = 'survey')
SELECT 'live_answer_of_deleted_response' AS finding, answer_id AS entity_id,
       response_id AS parent_id
FROM live_answers JOIN responses r USING (response_id) WHERE r.deleted
UNION ALL
SELECT 'answer_without_response', answer_id, response_id
FROM response_answers ANTI JOIN responses USING (response_id)
UNION ALL
SELECT 'live_response_of_deleted_survey', response_id, survey_id
FROM live_responses JOIN surveys s USING (survey_id) WHERE s.deleted
UNION ALL
SELECT 'response_without_survey', response_id, survey_id
FROM responses ANTI JOIN surveys USING (survey_id)
UNION ALL
SELECT 'deleted_without_stamp', response_id, survey_id
FROM responses WHERE deleted AND deleted_date IS NULL
UNION ALL
SELECT 'stamped_but_live', response_id, survey_id FROM live_responses WHERE deleted_date IS NOT NULL
