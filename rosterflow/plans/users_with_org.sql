-- Users with their organization's name, kept when the organization is missing.
SELECT u.id AS user_id, u.email, u.full_name, u.role, u.organization_id, o.name AS organization_name
FROM users u LEFT JOIN organizations o ON o.id = u.organization_id
