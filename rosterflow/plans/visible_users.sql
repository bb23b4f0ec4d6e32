-- Profiles each user may read: same organization, or itself.
SELECT p.id AS principal_id, u.id AS user_id
FROM users p JOIN users u ON u.organization_id = p.organization_id
UNION ALL
SELECT id, id FROM users WHERE organization_id IS NULL
