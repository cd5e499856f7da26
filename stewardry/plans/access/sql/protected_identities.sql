SELECT identity_key FROM admins UNION SELECT 'admin'
