WITH RECURSIVE
folders AS (SELECT object_id AS folder_id, parent_id FROM content_objects WHERE kind = 'folder'),
lies_in AS (
    SELECT object_id, created_date, parent_id AS folder_id FROM live_surveys
    UNION
    SELECT object_id, created_date, parent_id FROM lies_in JOIN folders USING (folder_id)
)
SELECT folder_id, count(object_id) AS live_surveys,
       count(*) FILTER (created_date < TIMESTAMP '2023-06-24') AS expiring_surveys,
       CASE live_surveys WHEN 0 THEN 'empty' WHEN expiring_surveys THEN 'emptied' ELSE 'kept' END
           AS state
FROM folders LEFT JOIN lies_in USING (folder_id) GROUP BY folder_id
