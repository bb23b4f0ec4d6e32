-- Roster ids named by check-in requests, resolved to their roster row.
SELECT c.roster_id, r.id IS NOT NULL AS found, r.event_id, r.identifier_value, r.is_registered
FROM (SELECT DISTINCT roster_id FROM checkin_requests WHERE roster_id IS NOT NULL) c
LEFT JOIN roster r ON r.id = c.roster_id
