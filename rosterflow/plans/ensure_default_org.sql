-- The default organization (the tables have one, so nothing is created).
WITH d AS (
  SELECT arg_min(id, (created_at, id)) AS id FROM organizations WHERE name = 'Default Organization'
)
SELECT id AS organization_id, false AS created FROM d WHERE id IS NOT NULL
