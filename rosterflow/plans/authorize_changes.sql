-- Policy decision for every event edit and check-in request; default deny.
WITH ed AS (SELECT DISTINCT request_id, action, event_id, actor_id FROM event_edits),
cr AS (SELECT DISTINCT request_id, kind, roster_id, event_id, actor_id FROM checkin_requests)
SELECT ed.request_id, 'event_edit' AS source,
  coalesce(CASE
    WHEN u.id IS NULL THEN false
    WHEN ed.action = 'create' THEN u.role = 'admin' AND u.organization_id IS NOT NULL
    WHEN ed.action IN ('update', 'delete') THEN u.role = 'admin' AND e.id IS NOT NULL AND NOT e.is_deleted
         AND e.organization_id = u.organization_id
    ELSE false END, false) AS allowed
FROM ed LEFT JOIN users u ON u.id = ed.actor_id LEFT JOIN reg_events e ON e.id = ed.event_id
UNION ALL
SELECT cr.request_id, 'checkin',
  coalesce(CASE
    WHEN cr.kind NOT IN ('roster', 'walk_in') THEN false
    ELSE e.id IS NOT NULL AND NOT e.is_deleted AND e.organization_id = u.organization_id
         AND (cr.kind = 'walk_in' OR re.organization_id = u.organization_id) END, false)
FROM cr LEFT JOIN users u ON u.id = cr.actor_id LEFT JOIN reg_events e ON e.id = cr.event_id
LEFT JOIN roster r ON r.id = cr.roster_id LEFT JOIN reg_events re ON re.id = r.event_id
