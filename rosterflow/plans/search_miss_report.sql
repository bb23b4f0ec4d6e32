-- Per event: roster searches, searches with no result, and blank searches.
WITH s AS (
  SELECT s.term_id, s.event_id,
         regexp_replace(lower(s.term), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS t,
         coalesce(e.organization_id = u.organization_id AND NOT e.is_deleted, false) AS allowed
  FROM search_terms s LEFT JOIN reg_events e ON e.id = s.event_id LEFT JOIN users u ON u.id = s.actor_id
  WHERE s.scope = 'roster'
), hit AS (
  SELECT DISTINCT s.term_id FROM s JOIN roster r ON r.event_id = s.event_id AND NOT r.is_registered
  WHERE s.allowed AND (s.t = '' OR coalesce(
        lower(r.full_name) LIKE '%' || replace(replace(s.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.email) LIKE '%' || replace(replace(s.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.dni) LIKE '%' || replace(replace(s.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.identifier_value) LIKE '%' || replace(replace(s.t, '\', '\\'), '*', '%') || '%' ESCAPE '\', false))
)
SELECT s.event_id, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE hit.term_id IS NULL) AS BIGINT) AS misses,
       CAST(count(*) FILTER (WHERE s.t = '') AS BIGINT) AS blank
FROM s LEFT JOIN hit ON hit.term_id = s.term_id GROUP BY s.event_id
