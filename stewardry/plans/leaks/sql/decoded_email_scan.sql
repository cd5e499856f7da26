WITH well_formed AS MATERIALIZED (FROM scanned_exports WHERE json_valid(content)),
strings AS (
    SELECT export_id, survey_id,
           unnest([node.key, if(node.type = 'VARCHAR', node.atom ->> '$', NULL)]) AS text
    FROM well_formed, json_tree(content) node
),
found AS (
    SELECT export_id, survey_id, lower(unnest(emails)) AS email, 'raw_only' AS side FROM well_formed
    UNION
    SELECT export_id, survey_id,
           lower(unnest(regexp_extract_all(
               text, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))),
           'decoded_only'
    FROM strings
)
SELECT export_id, email, survey_id, if(count(*) = 2, 'both', min(side)) AS found_in
FROM found GROUP BY export_id, email, survey_id
