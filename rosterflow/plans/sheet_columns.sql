-- Each file's columns in header order, flagging those filled in its first non-blank row.
WITH hdr AS (SELECT file_id, arg_min(header, row_no) AS header FROM sheet_rows GROUP BY file_id),
first AS (
  SELECT file_id, arg_min(cells, row_no) AS cells FROM sheet_rows
  WHERE len(list_filter(map_values(cells), lambda v: v IS NOT NULL AND v <> '')) > 0 GROUP BY file_id
), cols AS (SELECT file_id, unnest(header) AS col, generate_subscripts(header, 1) AS pos FROM hdr)
SELECT c.file_id, CAST(c.pos AS INTEGER) AS position, c.col AS column_name,
       coalesce(f.cells[c.col] <> '', false) AS in_first_row
FROM cols c LEFT JOIN first f ON f.file_id = c.file_id
