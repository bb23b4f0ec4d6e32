-- Roster searches per actor, event and hour; how many matched 50 rows or more, and the most matches of one.
WITH t AS (
  SELECT s.term_id, s.event_id,
         regexp_replace(lower(s.term), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM search_terms s
  JOIN reg_events e ON e.id = s.event_id AND NOT e.is_deleted
  JOIN users u ON u.id = s.actor_id AND u.organization_id = e.organization_id
  WHERE s.scope = 'roster'
), m AS (
  SELECT t.term_id, count(*) AS found
  FROM t JOIN roster r ON r.event_id = t.event_id AND NOT r.is_registered
  WHERE t.t <> '' AND coalesce(
        lower(r.full_name) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.email) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.dni) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.identifier_value) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\', false)
  GROUP BY t.term_id
)
SELECT s.event_id, s.actor_id, date_trunc('hour', s.requested_at) AS hour, count(*) AS searches,
       count(*) FILTER (m.found >= 50) AS capped, coalesce(max(m.found), 0) AS most_matches
FROM search_terms s LEFT JOIN m USING (term_id)
WHERE s.scope = 'roster' GROUP BY 1, 2, 3
