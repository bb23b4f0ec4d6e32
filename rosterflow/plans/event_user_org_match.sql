-- Organization match of each (event, actor) pair of check-in requests.
SELECT c.event_id, c.actor_id, e.organization_id AS event_org, u.organization_id AS user_org,
       coalesce(e.organization_id = u.organization_id, false) AS match
FROM (SELECT DISTINCT event_id, actor_id FROM checkin_requests) c
LEFT JOIN reg_events e ON e.id = c.event_id LEFT JOIN users u ON u.id = c.actor_id
