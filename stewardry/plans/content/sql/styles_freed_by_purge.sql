SELECT style.object_id AS style_id, style.name, count(*) AS expiring_surveys
FROM content_objects style JOIN live_surveys s ON s.style_id = style.object_id
WHERE style.kind = 'style' AND style.created_date < TIMESTAMP '2023-06-24'
  AND style.in_use AND style.is_editable AND lower(style.name) IS DISTINCT FROM 'default'
GROUP BY style.object_id, style.name
HAVING count(*) FILTER (s.created_date < TIMESTAMP '2023-06-24') = count(*)
