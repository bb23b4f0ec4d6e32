-- Pending roster of every event sorted by name ascending, ties newest upload first.
SELECT id AS roster_id, event_id,
  CAST(row_number() OVER (PARTITION BY event_id ORDER BY
       coalesce(lower(coalesce(nullif(full_name, ''), nullif(identifier_value, ''))), '') COLLATE "binary",
       uploaded_at DESC, id) AS INTEGER) AS position
FROM roster WHERE NOT is_registered
