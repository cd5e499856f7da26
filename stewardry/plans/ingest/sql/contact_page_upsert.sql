WITH pulled AS (FROM listed_contacts WHERE identity_key <> '')
SELECT unique_identifier, email, phone_sms, status, is_email_verified, created, 'kept' AS action
FROM credential_rows ANTI JOIN pulled USING (identity_key)
UNION ALL
SELECT unique_identifier, p.email, p.phone_sms, p.status, p.is_email_verified, created,
       if(p.email IS DISTINCT FROM c.email OR p.phone_sms IS DISTINCT FROM c.phone_sms
          OR p.status IS DISTINCT FROM c.status
          OR p.is_email_verified IS DISTINCT FROM c.is_email_verified, 'updated', 'kept')
FROM credential_rows c JOIN pulled p USING (identity_key)
UNION ALL
SELECT contact_id, email, phone_sms, status, is_email_verified, NULL, 'inserted'
FROM pulled ANTI JOIN credential_rows USING (identity_key)
