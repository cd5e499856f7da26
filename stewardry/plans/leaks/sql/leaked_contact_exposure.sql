SELECT leaked AS email, count(DISTINCT survey_id) AS surveys, count(*) AS mentions,
       (SELECT count(DISTINCT identity_key) FROM credential_rows WHERE address = leaked) AS owners,
       EXISTS (FROM credential_rows JOIN admins USING (identity_key) WHERE address = leaked)
           AS admin_owner
FROM (
    SELECT survey_id, lower(unnest(emails)) AS leaked
    FROM latest_exports WHERE survey_id IN (SELECT object_id FROM live_surveys)
)
GROUP BY leaked
