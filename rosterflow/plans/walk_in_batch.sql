-- Outcome of every walk-in registration.
WITH req AS (
  SELECT DISTINCT request_id, event_id, actor_id, full_name, email, area FROM checkin_requests WHERE kind = 'walk_in'
), t AS (
  SELECT q.*,
    coalesce(regexp_replace(q.full_name, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g'), '') AS n,
    coalesce(regexp_replace(q.email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g'), '') AS m,
    coalesce(regexp_replace(q.area, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g'), '') AS a,
    coalesce(e.organization_id = u.organization_id AND NOT e.is_deleted, false) AS ok
  FROM req q LEFT JOIN reg_events e ON e.id = q.event_id LEFT JOIN users u ON u.id = q.actor_id
), s AS (
  SELECT *, CASE WHEN n = '' THEN 'missing_name' WHEN m = '' THEN 'missing_email'
    WHEN NOT regexp_full_match(m, '[^@\x{09}-\x{0D}\x{20}\x{85}\p{Z}]+@[^@\x{09}-\x{0D}\x{20}\x{85}\p{Z}]+\.[^@\x{09}-\x{0D}\x{20}\x{85}\p{Z}]+') THEN 'bad_email'
    WHEN a = '' THEN 'missing_area' WHEN NOT ok THEN 'not_authorized' ELSE 'registered' END AS status
  FROM t
)
SELECT request_id, event_id, status,
  CASE WHEN status = 'registered' THEN full_name END AS full_name,
  CASE WHEN status = 'registered' THEN email END AS email,
  CASE WHEN status = 'registered' THEN area END AS area
FROM s
