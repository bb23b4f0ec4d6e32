-- First five distinct non-blank rows of every file.
WITH sr AS (SELECT * FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY file_id, row_no) = 1)
SELECT file_id, row_no, cells FROM sr
WHERE len(list_filter(map_values(cells), lambda v: v IS NOT NULL AND v <> '')) > 0
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_no) <= 5
