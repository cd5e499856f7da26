WITH versions AS (
    SELECT *, row_number() OVER in_order AS version, lead(exported_at) OVER in_order AS next_at
    FROM scanned_exports WHERE language_code = 'en-US' AND content <> ''
    WINDOW in_order AS (PARTITION BY survey_id ORDER BY exported_at, export_id)
),
sightings AS (
    SELECT *, version - row_number() OVER (PARTITION BY survey_id, email ORDER BY version) AS spell
    FROM (
        SELECT DISTINCT survey_id, export_id, exported_at, version, next_at,
               lower(unnest(emails)) AS email
        FROM versions
    )
)
SELECT survey_id, email, arg_min(export_id, version) AS first_export_id,
       min(exported_at) AS first_seen, count(*) AS exports,
       last(next_at ORDER BY version) AS removed_at
FROM sightings GROUP BY survey_id, email, spell
