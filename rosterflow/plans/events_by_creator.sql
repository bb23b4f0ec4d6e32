-- Events whose creator is a known user.
SELECT e.created_by AS user_id, e.id AS event_id, e.is_deleted
FROM reg_events e WHERE e.created_by IN (SELECT id FROM users)
