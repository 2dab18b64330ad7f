-- Every sheet of every listed workbook with its cell count.
WITH counts AS (SELECT path, sheet, count(*) AS n FROM sheet_cells GROUP BY path, sheet)
SELECT s.path, s.sheet, s.sheet_index, coalesce(c.n, 0)::BIGINT AS cell_count
FROM workbook_sheets s LEFT JOIN counts c ON c.path = s.path AND c.sheet = s.sheet
WHERE s.path IN (SELECT path FROM workbook_files)
