SELECT *, identity_key IN (FROM qualified) AS qualifies FROM last_logins
