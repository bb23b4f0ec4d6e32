-- Versions of roster rows: the snapshot at seq -1, then every change message in log order.
WITH steps AS (
  SELECT id, -1 AS seq, event_id, is_registered, uploaded_at AS valid_from, 'SNAPSHOT' AS op FROM roster
  UNION
  SELECT id, seq, new_roster.event_id, new_roster.is_registered, commit_ts, op FROM change_log WHERE table_name = 'roster'
)
SELECT id, seq, event_id, is_registered, valid_from, valid_to
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM steps)
WHERE op <> 'DELETE'
