-- Cards of live events: escaped name, date label and creation label as of 2027-01-01 00:00 UTC.
WITH e AS (
  SELECT *, epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(created_at) AS d
  FROM reg_events WHERE NOT is_deleted AND organization_id IS NOT NULL
)
SELECT id AS event_id,
  replace(replace(replace(replace(replace(coalesce(name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS name_label,
  coalesce(strftime(event_date, '%b %-d, %Y'), 'No date set') AS date_label,
  CASE WHEN d < 60000000 THEN 'Just now'
       WHEN d < 3600000000 THEN CASE WHEN d // 60000000 = 1 THEN '1 min ago' ELSE CAST(d // 60000000 AS VARCHAR) || ' mins ago' END
       WHEN CAST(created_at AS DATE) = DATE '2027-01-01' THEN strftime(created_at, '%I:%M %p')
       ELSE strftime(created_at, '%b %-d, %Y') END AS created_label
FROM e
