-- Rows per release of the extracted observations.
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
),
faults AS (
    SELECT path, 'missing_file' AS fault, NULL::VARCHAR AS sheet, NULL::INTEGER AS row
    FROM workbook_files WHERE path NOT IN (SELECT path FROM workbook_sheets)
    UNION ALL
    SELECT path, 'missing_sheet', regexp_replace(wanted_sheet, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), NULL::INTEGER FROM resolved WHERE sheet IS NULL
    UNION ALL
    SELECT path, 'wrong_label', sheet, row FROM violations
),
headers AS (
    SELECT path, sheet, col,
           max(CASE WHEN row = 2 THEN text END) AS year_text,
           max(CASE WHEN row = 4 THEN text END) AS month_text
    FROM sheet_cells WHERE row IN (2, 4) GROUP BY path, sheet, col
),
months AS (
    SELECT path, sheet, col, year_text, month_text,
           TRY_CAST(translate(nullif(regexp_extract(year_text, '(20[0-9０-９]{2})年', 1), ''), '０１２３４５６７８９', '0123456789') AS INTEGER) AS y,
           TRY_CAST(translate(nullif(regexp_extract(month_text, '([0-9０-９]{1,2})月', 1), ''), '０１２３４５６７８９', '0123456789') AS INTEGER) AS m
    FROM headers
),
column_months AS (
    SELECT path, sheet, col, year_text, month_text,
           CASE WHEN y IS NOT NULL AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS month
    FROM months
),
observations AS (
    SELECT m.month, f.office_code, e.occupation_name, r.metric_name, c.number AS value, r.unit, f.release_id AS source_file
    FROM sheet_cells c
    JOIN entity_rows e ON e.row = c.row
    JOIN resolved r ON r.path = c.path AND r.sheet = c.sheet
    JOIN column_months m ON m.path = c.path AND m.sheet = c.sheet AND m.col = c.col AND m.month IS NOT NULL
    JOIN workbook_files f ON f.path = c.path
    JOIN release_periods p ON p.release_id = f.release_id AND m.month BETWEEN p.start_month AND p.end_month
    WHERE c.path NOT IN (SELECT path FROM faults)
)
SELECT source_file, count(*)::BIGINT AS rows FROM observations GROUP BY source_file
