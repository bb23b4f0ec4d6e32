-- Per user, counts of the users, events, participants and roster rows it may read.
WITH ev AS (SELECT id, organization_id FROM reg_events WHERE NOT is_deleted AND organization_id IS NOT NULL)
SELECT u.id AS principal_id,
  CAST(CASE WHEN u.organization_id IS NULL THEN 1
       ELSE (SELECT count(*) FROM users m WHERE m.organization_id = u.organization_id) END AS BIGINT) AS visible_users,
  CAST((SELECT count(*) FROM ev WHERE ev.organization_id = u.organization_id) AS BIGINT) AS visible_events,
  CAST((SELECT count(*) FROM participants p JOIN ev ON ev.id = p.event_id
        WHERE ev.organization_id = u.organization_id) AS BIGINT) AS visible_participants,
  CAST((SELECT count(*) FROM roster r JOIN ev ON ev.id = r.event_id
        WHERE ev.organization_id = u.organization_id) AS BIGINT) AS visible_roster
FROM users u
