SELECT survey_id, question, count(*) AS live_answers,
       count(*) FILTER (len(emails) > 0) AS answers_with_email, sum(len(emails))::BIGINT AS matches,
       len(list_distinct([lower(email) FOR email IN flatten(list(emails))])) AS distinct_emails
FROM (
    SELECT *, regexp_extract_all(coalesce(answer, ''),
                                 '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS emails
    FROM live_answers
)
GROUP BY survey_id, question HAVING matches > 0
