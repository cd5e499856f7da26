SELECT identity_key, min(side) AS verdict, count(*) AS style_edits
FROM (
    SELECT lower(rtrim(created_by, ' ')) AS identity_key, 'wrongly_credited' AS side
    FROM recent_style_edits WHERE created_by IS NOT NULL
    UNION ALL
    SELECT lower(rtrim(modified_by, ' ')), 'missed' FROM recent_style_edits
)
ANTI JOIN (FROM recent_work WHERE NOT (kind = 'style' AND action = 'modify')) USING (identity_key)
GROUP BY identity_key HAVING count(DISTINCT side) = 1
