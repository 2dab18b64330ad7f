-- First thirty keyword hits per sheet, with the number left out.
WITH hits AS (
    SELECT path, sheet, address, row, col, text FROM sheet_cells
    WHERE contains(text, '新規求人') OR contains(text, '有効求人') OR contains(text, '有効求人倍率')
       OR contains(text, '情報処理・通信技術者')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path, sheet ORDER BY row, col)::INTEGER AS rank,
           greatest(count(*) OVER (PARTITION BY path, sheet) - 30, 0)::BIGINT AS more
    FROM hits
)
SELECT path, sheet, address, row, col, text, rank, more FROM ranked WHERE rank <= 30
