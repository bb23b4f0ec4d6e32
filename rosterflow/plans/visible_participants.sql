-- Participant rows per user and visible event.
SELECT u.id AS principal_id, e.id AS event_id, CAST(count(*) AS BIGINT) AS participants
FROM users u JOIN reg_events e ON e.organization_id = u.organization_id AND NOT e.is_deleted
JOIN participants p ON p.event_id = e.id
GROUP BY u.id, e.id
