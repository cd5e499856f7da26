WITH judged AS (
    SELECT *, response_id IN (SELECT response_id FROM expired_responses) AS expired,
           (SELECT count(*) FROM live_answers a WHERE a.response_id = r.response_id) AS answers
    FROM responses r
)
SELECT response_id, survey_id, if(expired, true, deleted) AS deleted,
       if(expired, TIMESTAMP '2024-06-01', deleted_date) AS deleted_date, expired,
       if(expired, answers, 0) AS answers_flagged, if(expired, 0, answers) AS live_answers
FROM judged
