-- Live events of each user's organization.
SELECT u.id AS principal_id, e.id AS event_id
FROM users u JOIN reg_events e ON e.organization_id = u.organization_id
WHERE NOT e.is_deleted
