-- Pending roster of every event as escaped display rows, newest upload first.
WITH r AS (
  SELECT id, event_id, uploaded_at,
         coalesce(nullif(full_name, ''), nullif(identifier_value, '')) AS dn,
         CASE WHEN concat_ws(' • ', nullif(email, ''), nullif(dni, '')) = '' THEN '-'
              ELSE concat_ws(' • ', nullif(email, ''), nullif(dni, '')) END AS cl,
         coalesce(nullif(area, ''), '-') AS al
  FROM roster WHERE NOT is_registered
)
SELECT id AS roster_id, event_id,
  replace(replace(replace(replace(replace(coalesce(dn, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS display_name,
  replace(replace(replace(replace(replace(cl, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS contact_label,
  replace(replace(replace(replace(replace(al, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS area_label,
  CAST(row_number() OVER (PARTITION BY event_id ORDER BY uploaded_at DESC, id) AS INTEGER) AS position
FROM r
