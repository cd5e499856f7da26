SELECT *, recent_responses > 0 OR recent_invitations > 0 AS still_used
FROM (
    SELECT s.object_id AS survey_id,
           (SELECT count(*) FROM live_responses r WHERE r.survey_id = s.object_id)
               AS live_responses,
           (SELECT count(*) FROM live_responses r
            WHERE r.survey_id = s.object_id AND last_edit > TIMESTAMP '2023-06-24')
               AS recent_responses,
           (SELECT max(last_edit) FROM live_responses r WHERE r.survey_id = s.object_id)
               AS newest_edit,
           (SELECT count(*) FROM live_responses r JOIN live_answers USING (response_id)
            WHERE r.survey_id = s.object_id) AS live_answers,
           (SELECT count(*) FROM content_objects i
            WHERE i.kind = 'invitation' AND i.parent_id = s.object_id
              AND i.last_sent > TIMESTAMP '2023-06-24') AS recent_invitations
    FROM live_surveys s WHERE created_date < TIMESTAMP '2023-06-24'
)
