SELECT cutoff::DATE AS cutoff,
       (SELECT count(*) FROM live_responses WHERE last_edit < m.cutoff) AS expired_responses,
       (SELECT count(*) FROM live_responses JOIN live_answers USING (response_id)
        WHERE last_edit < m.cutoff) AS expired_answers,
       (SELECT count(DISTINCT survey_id) FROM live_responses WHERE last_edit < m.cutoff)
           AS surveys_affected,
       (SELECT count(survey_id) FROM (
            SELECT survey_id FROM live_responses GROUP BY survey_id
            HAVING count(last_edit) = count(*) AND max(last_edit) < m.cutoff)) AS surveys_emptied,
       (SELECT count(DISTINCT lower(rtrim(unique_identifier, ' '))) FROM live_responses
        WHERE last_edit < m.cutoff) AS respondents_affected
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) m(cutoff)
