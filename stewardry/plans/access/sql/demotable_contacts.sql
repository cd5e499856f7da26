SELECT * FROM listed_contacts WHERE identity_key NOT IN ('', 'admin')
