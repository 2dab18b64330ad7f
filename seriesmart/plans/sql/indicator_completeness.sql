-- Spliced series years with other than twelve distinct months.
WITH spliced AS (
    SELECT o.* FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
)
SELECT office_code, occupation_name, metric_name, year(month)::BIGINT AS year, count(DISTINCT month)::BIGINT AS month_count
FROM spliced GROUP BY office_code, occupation_name, metric_name, year(month)
HAVING count(DISTINCT month) <> 12
