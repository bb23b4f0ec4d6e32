-- Identifiers listed at least twice in one event's roster, ignoring case and outer white space.
SELECT event_id, identifier_type,
       lower(regexp_replace(identifier_value, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g')) AS identifier_key,
       CAST(count(*) AS BIGINT) AS rows, CAST(count_if(NOT is_registered) AS BIGINT) AS pending
FROM roster WHERE identifier_value <> 'Unknown'
GROUP BY 1, 2, 3 HAVING count(*) >= 2
