SELECT response_id, survey_id, last_edit,
       (SELECT count(*) FROM response_answers a WHERE a.response_id = r.response_id AND a.deleted)
           AS answers_restored
FROM responses r WHERE deleted AND deleted_date = TIMESTAMP '2024-05-15 03:00:00'
