-- Roster rows and pending rows per user and visible event.
SELECT u.id AS principal_id, e.id AS event_id, CAST(count(*) AS BIGINT) AS roster_rows,
       CAST(count_if(NOT r.is_registered) AS BIGINT) AS pending
FROM users u JOIN reg_events e ON e.organization_id = u.organization_id AND NOT e.is_deleted
JOIN roster r ON r.event_id = e.id
GROUP BY u.id, e.id
