-- Each user's own organization row.
SELECT u.id AS principal_id, o.id AS organization_id, o.name
FROM users u JOIN organizations o ON o.id = u.organization_id
