-- Pending roster rows per event, deleted events included.
SELECT e.id AS event_id, CAST(count(r.id) AS BIGINT) AS pending
FROM reg_events e LEFT JOIN roster r ON r.event_id = e.id AND NOT r.is_registered GROUP BY e.id
