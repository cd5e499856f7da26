SELECT login_day, is_admin, count(*) AS logins, count(DISTINCT identity_key) AS identities
FROM (
    SELECT DISTINCT identity_key, last_login, last_login::DATE AS login_day,
           identity_key IN (FROM admins) AS is_admin
    FROM login_rows
)
GROUP BY login_day, is_admin
