-- Acting principals resolved to organization, role and admin flag.
WITH p AS (
  SELECT actor_id AS principal_id FROM checkin_requests UNION
  SELECT actor_id FROM event_edits UNION
  SELECT actor_id FROM search_terms UNION
  SELECT actor_id FROM upload_files
)
SELECT p.principal_id, u.organization_id, u.role, coalesce(u.role = 'admin', false) AS is_admin
FROM p LEFT JOIN users u ON u.id = p.principal_id
