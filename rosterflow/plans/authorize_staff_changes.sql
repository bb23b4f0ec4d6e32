-- The tenant policy for changes to staff profiles and organizations.
SELECT s.request_id, coalesce(a.id IS NOT NULL AND CASE
    WHEN s.kind = 'organization' THEN s.action = 'update' AND a.role = 'admin' AND a.organization_id = s.target_id AND o.id IS NOT NULL
    WHEN s.kind <> 'user' THEN false
    WHEN s.action = 'create' THEN a.role = 'admin' AND a.organization_id = s.organization_id
    WHEN t.id IS NULL THEN false
    WHEN s.action = 'update' AND a.id = t.id THEN (s.role IS NULL OR s.role IS NOT DISTINCT FROM t.role)
      AND (s.organization_id IS NULL OR s.organization_id IS NOT DISTINCT FROM t.organization_id)
    WHEN s.action = 'update' THEN a.role = 'admin' AND a.organization_id = t.organization_id
      AND (s.organization_id IS NULL OR s.organization_id = a.organization_id)
    WHEN s.action = 'delete' THEN a.role = 'admin' AND a.organization_id = t.organization_id
    ELSE false END, false) AS allowed
FROM (SELECT DISTINCT * FROM staff_edits) s
LEFT JOIN users a ON a.id = s.actor_id
LEFT JOIN users t ON t.id = s.target_id
LEFT JOIN organizations o ON o.id = s.target_id
