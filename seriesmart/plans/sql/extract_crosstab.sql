-- Every entity-row cell against its column month, unchecked.
WITH headers AS (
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
)
SELECT c.path, c.sheet, c.row, c.col, e.occupation_name, m.month, c.number, c.text
FROM sheet_cells c JOIN entity_rows e ON e.row = c.row
JOIN column_months m ON m.path = c.path AND m.sheet = c.sheet AND m.col = c.col
WHERE m.month IS NOT NULL
