-- Per user, its organization's name and number of events, deleted included.
SELECT u.id AS user_id, u.organization_id, o.name AS organization_name,
       CAST((SELECT count(*) FROM reg_events e WHERE e.organization_id = u.organization_id) AS BIGINT) AS event_count
FROM users u LEFT JOIN organizations o ON o.id = u.organization_id
