SELECT *, identity_key IN (FROM admins) AS is_admin FROM accounts
