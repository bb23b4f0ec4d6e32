-- Live events per organization with the count label.
SELECT o.id AS organization_id, CAST(count(e.id) AS BIGINT) AS active_events,
       CASE WHEN count(e.id) = 1 THEN '1 event' ELSE CAST(count(e.id) AS VARCHAR) || ' events' END AS label
FROM organizations o LEFT JOIN reg_events e ON e.organization_id = o.id AND NOT e.is_deleted
GROUP BY o.id
