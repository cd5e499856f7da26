SELECT * REPLACE (true AS deleted, TIMESTAMP '2024-06-01' AS deleted_date) FROM expired_responses
UNION ALL
SELECT * FROM responses ANTI JOIN expired_responses USING (response_id)
