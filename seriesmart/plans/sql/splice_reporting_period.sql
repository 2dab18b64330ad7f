-- Every release cut to its trusted period, within the reporting period; repeats kept.
SELECT o.month, o.office_code, o.occupation_name, o.metric_name, o.value, o.unit, o.source_file
FROM indicator_obs o
WHERE o.month BETWEEN DATE '2013-01-01' AND DATE '2025-12-01'
  AND EXISTS (SELECT 1 FROM release_periods r
              WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
