WITH cased_roles AS (SELECT *, rtrim(unique_identifier, ' ') AS name FROM held_roles),
spellings AS (
    SELECT DISTINCT rtrim(unique_identifier, ' ') AS spelling, identity_key AS folded
    FROM credential_rows WHERE identity_key IS NOT NULL
),
compared AS (
    SELECT spelling AS user_name,
           CASE WHEN folded IN (FROM admins) THEN 'admin_before'
                WHEN folded IN (SELECT identity_key FROM held_roles WHERE is_respondent_role)
                    THEN 'respondent_before'
                ELSE 'none' END AS folded_before,
           CASE WHEN spelling IN (SELECT name FROM cased_roles WHERE is_admin_role)
                    THEN 'admin_before'
                WHEN spelling IN (SELECT name FROM cased_roles WHERE is_respondent_role)
                    THEN 'respondent_before'
                ELSE 'none' END AS cased_before,
           CASE WHEN folded = 'admin' THEN 'protected'
                WHEN folded IN (FROM qualified) THEN 'admin_after'
                ELSE 'respondent_after' END AS folded_after,
           CASE WHEN spelling = 'admin' THEN 'protected'
                WHEN spelling IN (
                    SELECT rtrim(user_name, ' ') FROM any_work
                    INTERSECT
                    SELECT rtrim(unique_identifier, ' ') FROM login_rows
                    WHERE last_login > TIMESTAMP '2024-05-23'
                ) THEN 'admin_after'
                ELSE 'respondent_after' END AS cased_after
    FROM spellings
)
FROM compared WHERE folded_before <> cased_before OR folded_after <> cased_after
