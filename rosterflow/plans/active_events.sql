-- Events that are not soft-deleted.
SELECT id AS event_id, organization_id, name FROM reg_events WHERE NOT is_deleted
