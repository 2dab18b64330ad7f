-- Staged indicator keys occurring more than once.
WITH spliced AS (
    SELECT o.* FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
),
staged_indicators AS (
    SELECT * FROM spliced
    WHERE occupation_name = '情報処理・通信技術者' AND metric_name IN ('新規求人', '有効求人', '有効求人倍率')
)
SELECT month, office_code, occupation_name, metric_name, count(*)::BIGINT AS row_count
FROM staged_indicators GROUP BY month, office_code, occupation_name, metric_name HAVING count(*) > 1
