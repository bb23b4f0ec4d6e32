-- Outcome of every roster check-in request; the earliest passing request per roster row wins.
WITH req AS (
  SELECT DISTINCT request_id, roster_id, event_id, actor_id, requested_at FROM checkin_requests WHERE kind = 'roster'
), j AS (
  SELECT q.*, r.identifier_value, r.full_name, r.email, r.dni, r.area,
    CASE WHEN r.id IS NULL THEN 'unknown_roster'
         WHEN q.event_id <> r.event_id THEN 'event_mismatch'
         WHEN NOT coalesce(e.organization_id = u.organization_id AND NOT e.is_deleted, false) THEN 'not_authorized'
         WHEN r.is_registered THEN 'already_registered' END AS pre
  FROM req q LEFT JOIN roster r ON r.id = q.roster_id
  LEFT JOIN reg_events e ON e.id = q.event_id LEFT JOIN users u ON u.id = q.actor_id
), s AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
    WHEN row_number() OVER (PARTITION BY roster_id, pre IS NULL ORDER BY requested_at, request_id) = 1 THEN 'checked_in'
    ELSE 'duplicate' END AS status
  FROM j
)
SELECT request_id, roster_id, status,
  CASE WHEN status = 'checked_in' THEN coalesce(nullif(full_name, ''), nullif(identifier_value, ''), 'Unknown') END AS full_name,
  CASE WHEN status = 'checked_in' THEN coalesce(nullif(email, ''), identifier_value || '@temp.com') END AS email,
  CASE WHEN status = 'checked_in' THEN nullif(dni, '') END AS dni,
  CASE WHEN status = 'checked_in' THEN coalesce(nullif(area, ''), 'Not specified') END AS area
FROM s
