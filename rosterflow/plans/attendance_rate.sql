-- Roster size, checked in, walk-ins and show-up rate per live event with a roster.
WITH r AS (SELECT event_id, count(*) AS n, count_if(is_registered) AS c FROM roster GROUP BY event_id),
w AS (SELECT p.event_id, count(*) AS n FROM participants p
      WHERE p.id NOT IN (SELECT registered_participant_id FROM roster WHERE registered_participant_id IS NOT NULL)
      GROUP BY p.event_id)
SELECT e.id AS event_id, CAST(r.n AS BIGINT) AS roster_rows, CAST(r.c AS BIGINT) AS checked_in,
       CAST(coalesce(w.n, 0) AS BIGINT) AS walk_ins, CAST(r.c AS DOUBLE) / r.n AS rate
FROM reg_events e JOIN r ON r.event_id = e.id LEFT JOIN w ON w.event_id = e.id
WHERE NOT e.is_deleted
