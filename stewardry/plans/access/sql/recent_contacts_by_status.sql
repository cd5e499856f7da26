SELECT unique_identifier, last_login, identity_key IN (FROM admins) AS is_admin
FROM login_rows SEMI JOIN accounts USING (identity_key) WHERE last_login > TIMESTAMP '2023-12-16'
