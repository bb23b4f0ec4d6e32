-- Participants of every event newest first, with escaped name and relative time
-- as of 2027-01-01 00:00 UTC.
WITH p AS (
  SELECT *, epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(registered_at) AS d FROM participants
)
SELECT id AS participant_id, event_id,
  replace(replace(replace(replace(replace(coalesce(full_name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS name_label,
  CASE WHEN d < 60000000 THEN 'Just now'
       WHEN d < 3600000000 THEN CASE WHEN d // 60000000 = 1 THEN '1 min ago' ELSE CAST(d // 60000000 AS VARCHAR) || ' mins ago' END
       WHEN CAST(registered_at AS DATE) = DATE '2027-01-01' THEN strftime(registered_at, '%I:%M %p')
       ELSE strftime(registered_at, '%b %-d, %I:%M %p') END AS time_label,
  CAST(row_number() OVER (PARTITION BY event_id ORDER BY registered_at DESC, id) AS INTEGER) AS position
FROM p
