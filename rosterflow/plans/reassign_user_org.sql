-- Users without a valid organization, moved to the default organization as admins.
WITH d AS (
  SELECT arg_min(id, (created_at, id)) AS id FROM organizations WHERE name = 'Default Organization'
)
SELECT u.id AS user_id, u.organization_id AS old_organization_id, (SELECT id FROM d) AS organization_id, 'admin' AS role
FROM users u WHERE u.organization_id IS NULL OR u.organization_id NOT IN (SELECT id FROM organizations)
