-- Resolved sheets whose entity labels are missing or unexpected.
WITH listed_sheets AS (
    SELECT s.* FROM workbook_sheets s WHERE s.path IN (SELECT path FROM workbook_files)
),
matches AS (
    SELECT s.path, t.wanted_sheet, arg_min(s.sheet, s.sheet_index) AS sheet, min(s.sheet_index) AS sheet_index
    FROM listed_sheets s JOIN sheet_targets t ON regexp_replace(s.sheet, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = regexp_replace(t.wanted_sheet, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
    GROUP BY s.path, t.wanted_sheet
),
resolved AS (
    SELECT f.path, t.wanted_sheet, m.sheet, m.sheet_index, t.metric_name, t.unit
    FROM (SELECT DISTINCT path FROM listed_sheets) f CROSS JOIN sheet_targets t
    LEFT JOIN matches m ON m.path = f.path AND m.wanted_sheet = t.wanted_sheet
),
violations AS (
    SELECT r.path, r.sheet, e.row, e.occupation_name AS expected, c.text AS found
    FROM (SELECT DISTINCT path, sheet FROM resolved WHERE sheet IS NOT NULL) r
    CROSS JOIN entity_rows e
    LEFT JOIN sheet_cells c ON c.path = r.path AND c.sheet = r.sheet AND c.row = e.row AND c.col = 1
    WHERE c.text IS NULL OR regexp_replace(c.text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> regexp_replace(e.occupation_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
)
SELECT * FROM violations
