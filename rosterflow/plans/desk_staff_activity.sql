-- Registrations, events and first and last check-in per desk staff member.
SELECT p.registered_by AS user_id, u.full_name AS staff_name, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(DISTINCT p.event_id) AS BIGINT) AS events, min(p.registered_at) AS first_at,
       max(p.registered_at) AS last_at
FROM participants p LEFT JOIN users u ON u.id = p.registered_by
WHERE p.registered_by IS NOT NULL GROUP BY p.registered_by, u.full_name
