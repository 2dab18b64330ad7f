-- Staged (office, occupation, metric) combinations whose row count from 2013 to 2025 is not 156.
WITH spliced AS (
    SELECT o.* FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
),
staged_indicators AS (
    SELECT * FROM spliced
    WHERE occupation_name = '情報処理・通信技術者' AND metric_name IN ('新規求人', '有効求人', '有効求人倍率')
),
expected AS (
    SELECT o.office_code, '情報処理・通信技術者' AS occupation_name, m.metric_name
    FROM (SELECT DISTINCT office_code FROM staged_indicators) o,
         (VALUES ('新規求人'), ('有効求人'), ('有効求人倍率')) m(metric_name)
),
actual AS (
    SELECT office_code, occupation_name, metric_name, count(*) AS n
    FROM staged_indicators WHERE month BETWEEN DATE '2013-01-01' AND DATE '2025-12-01'
    GROUP BY office_code, occupation_name, metric_name
)
SELECT e.office_code, e.occupation_name, e.metric_name, coalesce(a.n, 0)::BIGINT AS actual_rows, 156::BIGINT AS expected_rows
FROM expected e LEFT JOIN actual a
  ON a.office_code = e.office_code AND a.occupation_name = e.occupation_name AND a.metric_name = e.metric_name
WHERE coalesce(a.n, 0) <> 156
