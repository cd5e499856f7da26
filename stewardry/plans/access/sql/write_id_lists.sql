SELECT min(unique_identifier) AS user_name, identity_key IN (FROM admins) AS is_admin
FROM login_rows SEMI JOIN accounts USING (identity_key) WHERE last_login > TIMESTAMP '2023-12-16'
GROUP BY identity_key
HAVING NOT regexp_matches(min(unique_identifier), '[\n\v\f\r\x{85}\x{2028}\x{2029}]')
