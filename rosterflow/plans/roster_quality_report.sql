-- Per event with a roster: rows, unknown identifiers, missing names, malformed emails, non-numeric DNIs.
WITH r AS (
  SELECT event_id, identifier_value, full_name, email, dni,
    regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS e,
    regexp_replace(dni, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS d
  FROM roster
)
SELECT event_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE identifier_value = 'Unknown') AS BIGINT) AS unknown_identifier,
  CAST(count(*) FILTER (WHERE full_name IS NULL OR full_name = '') AS BIGINT) AS missing_name,
  CAST(count(*) FILTER (WHERE email IS NOT NULL AND email <> ''
       AND NOT regexp_full_match(e, '[^@\x{09}-\x{0D}\x{20}\x{85}\p{Z}]+@[^@\x{09}-\x{0D}\x{20}\x{85}\p{Z}]+\.[^@\x{09}-\x{0D}\x{20}\x{85}\p{Z}]+')) AS BIGINT) AS bad_email,
  CAST(count(*) FILTER (WHERE dni IS NOT NULL AND dni <> '' AND NOT regexp_full_match(d, '[0-9]+')) AS BIGINT) AS dni_not_digits
FROM r GROUP BY event_id
