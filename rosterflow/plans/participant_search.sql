-- Participants of each participant term's event whose name, email or area
-- contains the term literally, ignoring case.
WITH t AS (
  SELECT s.term_id, s.event_id,
         regexp_replace(lower(s.term), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM search_terms s
  JOIN reg_events e ON e.id = s.event_id AND NOT e.is_deleted
  JOIN users u ON u.id = s.actor_id AND u.organization_id = e.organization_id
  WHERE s.scope = 'participants'
)
SELECT t.term_id, p.id AS participant_id
FROM t JOIN participants p ON p.event_id = t.event_id
WHERE t.t = '' OR coalesce(contains(lower(p.full_name), t.t) OR contains(lower(p.email), t.t)
                          OR contains(lower(p.area), t.t), false)
