-- Rows before, deleted and after per table when soft-deleted events are purged.
WITH gone AS (SELECT id FROM reg_events WHERE is_deleted),
gp AS (SELECT id FROM participants WHERE event_id IN (SELECT id FROM gone))
SELECT 'reg_events' AS table_name, CAST((SELECT count(*) FROM reg_events) AS BIGINT) AS rows_before,
  CAST((SELECT count(*) FROM gone) AS BIGINT) AS rows_deleted,
  CAST((SELECT count(*) FROM reg_events) - (SELECT count(*) FROM gone) AS BIGINT) AS rows_after,
  CAST(0 AS BIGINT) AS links_cleared
UNION ALL
SELECT 'participants', (SELECT count(*) FROM participants), (SELECT count(*) FROM gp),
  (SELECT count(*) FROM participants) - (SELECT count(*) FROM gp), 0
UNION ALL
SELECT 'roster', (SELECT count(*) FROM roster),
  (SELECT count(*) FROM roster WHERE event_id IN (SELECT id FROM gone)),
  (SELECT count(*) FROM roster WHERE event_id NOT IN (SELECT id FROM gone)),
  (SELECT count(*) FROM roster WHERE event_id NOT IN (SELECT id FROM gone)
     AND registered_participant_id IN (SELECT id FROM gp))
