-- Cells of listed workbooks (absent files skipped).
SELECT path, sheet, sheet_index, row, col, address, text, number FROM sheet_cells
WHERE path IN (SELECT path FROM workbook_files)
