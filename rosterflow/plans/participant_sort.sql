-- Participants of every event, newest check-in first.
SELECT id AS participant_id, event_id,
  CAST(row_number() OVER (PARTITION BY event_id ORDER BY registered_at DESC, id) AS INTEGER) AS position
FROM participants
