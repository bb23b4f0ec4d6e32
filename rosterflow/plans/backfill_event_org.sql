-- Events without an organization moved to the default organization (OR rule, no creators listed).
WITH d AS (
  SELECT arg_min(id, (created_at, id)) AS id FROM organizations WHERE name = 'Default Organization'
)
SELECT e.id AS event_id, e.organization_id AS old_organization_id, (SELECT id FROM d) AS organization_id
FROM reg_events e WHERE e.organization_id IS NULL
