-- What deleting each organization alone would remove, clear and be stopped by, counted one organization at a time.
WITH counted AS (
  SELECT o.id AS organization_id,
    (SELECT count(*) FROM users u WHERE u.organization_id = o.id) AS users,
    (SELECT count(*) FROM reg_events e WHERE e.organization_id = o.id) AS events,
    (SELECT count(*) FROM participants p WHERE p.event_id IN (SELECT id FROM reg_events WHERE organization_id = o.id)) AS participants,
    (SELECT count(*) FROM roster r WHERE r.event_id IN (SELECT id FROM reg_events WHERE organization_id = o.id)) AS roster_rows,
    (SELECT count(*) FROM participants p WHERE p.registered_by IN (SELECT id FROM users WHERE organization_id = o.id)
       AND NOT EXISTS (SELECT 1 FROM reg_events e WHERE e.id = p.event_id AND e.organization_id = o.id)) AS registrars_cleared,
    (SELECT count(*) FROM roster r
     WHERE r.registered_participant_id IN (SELECT p.id FROM participants p JOIN reg_events e ON e.id = p.event_id AND e.organization_id = o.id)
       AND NOT EXISTS (SELECT 1 FROM reg_events e WHERE e.id = r.event_id AND e.organization_id = o.id)) AS links_cleared,
    (SELECT count(*) FROM reg_events e WHERE e.created_by IN (SELECT id FROM users WHERE organization_id = o.id)
       AND e.organization_id IS DISTINCT FROM o.id) AS blocking_events
  FROM organizations o
)
SELECT *, blocking_events = 0 AS allowed FROM counted
