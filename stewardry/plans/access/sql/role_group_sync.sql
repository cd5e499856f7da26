WITH role_groups AS (
    SELECT object_id AS group_id, role_key
    FROM content_objects JOIN role_keys ON lower(rtrim(name, ' ')) = role_key WHERE kind = 'group'
),
holders AS (SELECT group_id, identity_key FROM role_groups JOIN held_roles USING (role_key)),
members AS (
    SELECT group_id, identity_key FROM role_groups JOIN link_rows ON object_id = group_id
    WHERE kind = 'group_member' AND identity_key IS NOT NULL
)
SELECT *, 'add' AS change FROM (FROM holders EXCEPT FROM members)
UNION ALL
SELECT *, 'remove' FROM (FROM members EXCEPT FROM holders)
