SELECT if(grouping(survey_id) = 1, 'total', 'survey') AS level, survey_id,
       count(DISTINCT survey_id) AS surveys, count(*) AS all_responses,
       count(*) FILTER (is_old) AS old_responses,
       count(*) FILTER (is_old AND deleted IS NOT TRUE) AS expiring_responses,
       coalesce(sum(answers) FILTER (is_old AND deleted IS NOT TRUE), 0)::BIGINT AS expiring_answers
FROM (
    SELECT *, last_edit < TIMESTAMP '2023-01-01' AS is_old,
           (SELECT count(*) FROM live_answers a WHERE a.response_id = r.response_id) AS answers
    FROM responses r
)
GROUP BY ROLLUP (survey_id)
