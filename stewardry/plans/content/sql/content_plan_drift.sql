WITH by_api AS (SELECT object_id, kind FROM listed_deletions),
by_table AS (SELECT object_id, kind FROM expired_content)
SELECT *, 'api' AS only_in FROM (FROM by_api EXCEPT FROM by_table)
UNION ALL
SELECT *, 'database' FROM (FROM by_table EXCEPT FROM by_api)
