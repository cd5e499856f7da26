WITH newest_receipts AS (
    SELECT lower(rtrim(contact_id, ' ')) AS member, http_status
    FROM api_replies WHERE resource = 'group_member'
    QUALIFY row_number() OVER (PARTITION BY member ORDER BY reply_id DESC) = 1
)
SELECT identity_key, 'AllContactAdmins' AS group_name, min(unique_identifier) AS member_id,
       NOT EXISTS (
           FROM newest_receipts
           WHERE member = identity_key AND (http_status BETWEEN 200 AND 299) IS NOT TRUE
       ) AS accepted
FROM held_roles WHERE role_key = 'contact administrator' GROUP BY identity_key
