-- Source column of each role per file with a non-blank row, and the file's identifier.
WITH sr AS (
  SELECT * FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY file_id, row_no) = 1
), nb AS (
  SELECT * FROM sr WHERE len(list_filter(map_values(cells), lambda v: v IS NOT NULL AND v <> '')) > 0
), hdr AS (
  SELECT file_id, arg_min(header, row_no) AS header FROM sheet_rows GROUP BY file_id
), cols AS (
  SELECT file_id, unnest(header) AS col, generate_subscripts(header, 1) AS pos
  FROM hdr WHERE file_id IN (SELECT file_id FROM nb)
), normed AS (
  SELECT *, string_split(trim(regexp_replace(strip_accents(lower(replace(col, chr(65279), ''))),
                                              '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS words
  FROM cols
), hroles AS (
  SELECT *, CASE
    WHEN list_has_any(words, ['email', 'mail', 'correo']) THEN 'email'
    WHEN list_has_any(words, ['dni', 'cedula', 'documento', 'identification', 'identificacion']) THEN 'dni'
    WHEN list_has_any(words, ['area', 'department', 'departamento', 'team']) THEN 'area'
    WHEN list_has_any(words, ['name', 'nombre', 'nombres', 'participant', 'participante']) THEN 'full_name'
  END AS hrole FROM normed
), sample AS (
  SELECT * FROM nb QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_no) <= 5
), vals AS (
  SELECT file_id, e.key AS col, e.value AS v
  FROM (SELECT file_id, unnest(map_entries(cells)) AS e FROM sample)
  WHERE e.value IS NOT NULL AND e.value <> ''
), vstats AS (
  SELECT file_id, col, count(*) AS n,
         count_if(regexp_full_match(v, '[^@ ]+@[^@ ]+\.[^@ ]+')) AS ne,
         count_if(regexp_full_match(v, '[0-9]{6,12}')) AS nd
  FROM vals GROUP BY file_id, col
), cand AS (
  SELECT file_id, hrole AS role, col, 1 AS prio, pos FROM hroles WHERE hrole IS NOT NULL
  UNION ALL
  SELECT h.file_id, CASE WHEN s.ne >= 0.8 * s.n THEN 'email' WHEN s.nd >= 0.8 * s.n THEN 'dni' END, h.col, 2, h.pos
  FROM hroles h JOIN vstats s ON s.file_id = h.file_id AND s.col = h.col
  WHERE h.hrole IS NULL AND (s.ne >= 0.8 * s.n OR s.nd >= 0.8 * s.n)
  UNION ALL
  SELECT o.file_id, o.role, o.col, 0, c.pos
  FROM (SELECT file_id, e.key AS role, e.value AS col
        FROM (SELECT file_id, unnest(map_entries(override_mapping)) AS e FROM upload_files
              WHERE override_mapping IS NOT NULL)) o
  JOIN cols c ON c.file_id = o.file_id AND c.col = o.col
  WHERE o.role IN ('full_name', 'email', 'dni', 'area')
), pick AS (
  SELECT file_id, role, arg_min(col, prio * 1000000 + pos) AS col FROM cand GROUP BY file_id, role
), mapping AS (
  SELECT f.file_id,
    max(CASE WHEN p.role = 'full_name' THEN p.col END) AS full_name,
    max(CASE WHEN p.role = 'email' THEN p.col END) AS email,
    max(CASE WHEN p.role = 'dni' THEN p.col END) AS dni,
    max(CASE WHEN p.role = 'area' THEN p.col END) AS area
  FROM (SELECT DISTINCT file_id FROM nb) f LEFT JOIN pick p ON p.file_id = f.file_id
  GROUP BY f.file_id
), mapped AS (
  SELECT *,
    CASE WHEN dni IS NOT NULL THEN 'dni' WHEN email IS NOT NULL THEN 'email' WHEN full_name IS NOT NULL THEN 'name' END AS identifier_type,
    coalesce(dni, email, full_name) AS identifier_column
  FROM mapping
), gate AS (
  SELECT u.*, m.full_name, m.email, m.dni, m.area, m.identifier_type, m.identifier_column,
    CASE
      WHEN ext IS NULL OR ext NOT IN ('xlsx', 'xls', 'csv') THEN 'invalid_type'
      WHEN ext = 'xls' THEN 'unsupported_format'
      WHEN coalesce(u.size_bytes, 0) = 0 THEN 'missing_content'
      WHEN m.file_id IS NULL THEN 'empty'
      WHEN m.identifier_type IS NULL THEN 'no_identifier'
      ELSE 'accepted' END AS status
  FROM (SELECT *, CASE WHEN contains(regexp_extract(path, '([^/]*)$', 1), '.')
                       THEN lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) END AS ext
        FROM upload_files) u
  LEFT JOIN mapped m ON m.file_id = u.file_id
), norm AS (
  SELECT n.file_id, n.row_no, g.event_id, g.identifier_type,
    coalesce(nullif(n.cells[g.identifier_column], ''), 'Unknown') AS identifier_value,
    nullif(n.cells[g.full_name], '') AS full_name, nullif(n.cells[g.email], '') AS email,
    nullif(n.cells[g.dni], '') AS dni, nullif(n.cells[g.area], '') AS area,
    n.cells AS raw_data, false AS is_registered, CAST(NULL AS VARCHAR) AS registered_participant_id,
    g.uploaded_at
  FROM nb n JOIN gate g ON g.file_id = n.file_id AND g.status = 'accepted'
), applied AS (
  SELECT event_id, arg_max(file_id, (uploaded_at, file_id)) AS file_id FROM gate WHERE status = 'accepted'
  GROUP BY event_id
)
SELECT file_id, full_name, email, dni, area, identifier_type, identifier_column FROM mapped
