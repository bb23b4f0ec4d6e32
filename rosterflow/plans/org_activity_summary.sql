-- One activity line per tenant.
SELECT o.id AS organization_id,
  CAST((SELECT count(*) FROM users u WHERE u.organization_id = o.id) AS BIGINT) AS users,
  CAST((SELECT count(*) FROM users u WHERE u.organization_id = o.id AND u.role = 'admin') AS BIGINT) AS admins,
  CAST((SELECT count(*) FROM reg_events e WHERE e.organization_id = o.id AND NOT e.is_deleted) AS BIGINT) AS active_events,
  CAST((SELECT count(*) FROM reg_events e WHERE e.organization_id = o.id AND e.is_deleted) AS BIGINT) AS deleted_events,
  CAST((SELECT count(*) FROM roster r JOIN reg_events e ON e.id = r.event_id
        WHERE e.organization_id = o.id AND NOT e.is_deleted) AS BIGINT) AS roster_rows,
  CAST((SELECT count(*) FROM roster r JOIN reg_events e ON e.id = r.event_id
        WHERE e.organization_id = o.id AND NOT e.is_deleted AND NOT r.is_registered) AS BIGINT) AS pending,
  CAST((SELECT count(*) FROM participants p JOIN reg_events e ON e.id = p.event_id
        WHERE e.organization_id = o.id AND NOT e.is_deleted) AS BIGINT) AS participants
FROM organizations o
