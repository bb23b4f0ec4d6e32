-- Roster rows linked to a participant that does not exist.
SELECT id AS roster_id, event_id, registered_participant_id AS old_participant_id, is_registered
FROM roster WHERE registered_participant_id IS NOT NULL
  AND registered_participant_id NOT IN (SELECT id FROM participants)
