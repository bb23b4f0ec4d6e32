-- Newest-first positions of events per tenant, participants and roster rows per event.
SELECT 'reg_events' AS table_name, id, organization_id AS group_id,
       CAST(row_number() OVER (PARTITION BY organization_id ORDER BY created_at DESC, id) AS BIGINT) AS position
FROM reg_events
UNION ALL
SELECT 'participants', id, event_id,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY registered_at DESC, id) AS BIGINT)
FROM participants
UNION ALL
SELECT 'roster', id, event_id,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY uploaded_at DESC, id) AS BIGINT)
FROM roster
