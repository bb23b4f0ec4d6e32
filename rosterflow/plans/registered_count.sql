-- Participant rows per event, deleted events included.
SELECT e.id AS event_id, CAST(count(p.id) AS BIGINT) AS registered
FROM reg_events e LEFT JOIN participants p ON p.event_id = e.id GROUP BY e.id
