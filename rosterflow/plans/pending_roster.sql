-- Roster rows not yet checked in.
SELECT id AS roster_id, event_id, identifier_value FROM roster WHERE NOT is_registered
