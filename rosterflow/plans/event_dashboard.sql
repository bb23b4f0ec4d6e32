-- Every tenant's dashboard: live events of an organization, newest first,
-- with participant rows and pending roster rows per event.
SELECT e.organization_id, e.id AS event_id, e.name,
       CAST(coalesce(p.n, 0) AS BIGINT) AS registered,
       CAST(coalesce(r.n, 0) AS BIGINT) AS pending,
       CAST(row_number() OVER (PARTITION BY e.organization_id ORDER BY e.created_at DESC, e.id) AS BIGINT) AS position
FROM reg_events e
LEFT JOIN (SELECT event_id, count(*) AS n FROM participants GROUP BY event_id) p ON p.event_id = e.id
LEFT JOIN (SELECT event_id, count(*) AS n FROM roster WHERE NOT is_registered GROUP BY event_id) r ON r.event_id = e.id
WHERE NOT e.is_deleted AND e.organization_id IS NOT NULL
