-- Pending roster rows of each roster term's event that match the term, newest
-- upload first, at most 50 per term (all rows for a blank term).
WITH t AS (
  SELECT s.term_id, s.event_id,
         regexp_replace(lower(s.term), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM search_terms s
  JOIN reg_events e ON e.id = s.event_id AND NOT e.is_deleted
  JOIN users u ON u.id = s.actor_id AND u.organization_id = e.organization_id
  WHERE s.scope = 'roster'
), m AS (
  SELECT t.term_id, t.t, r.id AS roster_id,
         row_number() OVER (PARTITION BY t.term_id ORDER BY r.uploaded_at DESC, r.id) AS position
  FROM t JOIN roster r ON r.event_id = t.event_id AND NOT r.is_registered
  WHERE t.t = '' OR coalesce(
        lower(r.full_name) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.email) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.dni) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\'
     OR lower(r.identifier_value) LIKE '%' || replace(replace(t.t, '\', '\\'), '*', '%') || '%' ESCAPE '\', false)
)
SELECT term_id, roster_id, CAST(position AS INTEGER) AS position FROM m WHERE t = '' OR position <= 50
