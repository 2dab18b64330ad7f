-- Cells whose text contains any search keyword.
WITH hits AS (
    SELECT path, sheet, address, row, col, text FROM sheet_cells
    WHERE contains(text, '新規求人') OR contains(text, '有効求人') OR contains(text, '有効求人倍率')
       OR contains(text, '情報処理・通信技術者')
)
SELECT * FROM hits
