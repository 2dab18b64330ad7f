-- Keys where consecutive releases disagree within their overlap months.
WITH pairs(old_release, new_release, first_month, last_month) AS (
    VALUES ('2004_2012', '2012_2022', DATE '2012-03-01', DATE '2012-12-01'),
           ('2012_2022', '2023_2025', DATE '2022-01-01', DATE '2022-12-01')
),
rows AS (SELECT DISTINCT month, office_code, occupation_name, metric_name, value, source_file FROM indicator_obs),
old AS (
    SELECT p.old_release, p.new_release, r.month, r.office_code, r.occupation_name, r.metric_name, r.value
    FROM pairs p JOIN rows r ON r.source_file = p.old_release AND r.month BETWEEN p.first_month AND p.last_month
),
new AS (
    SELECT p.old_release, p.new_release, r.month, r.office_code, r.occupation_name, r.metric_name, r.value
    FROM pairs p JOIN rows r ON r.source_file = p.new_release AND r.month BETWEEN p.first_month AND p.last_month
)
SELECT coalesce(o.old_release, n.old_release) AS old_release, coalesce(o.new_release, n.new_release) AS new_release,
       coalesce(o.month, n.month) AS month, coalesce(o.office_code, n.office_code) AS office_code,
       coalesce(o.occupation_name, n.occupation_name) AS occupation_name,
       coalesce(o.metric_name, n.metric_name) AS metric_name,
       o.value AS old_value, n.value AS new_value,
       CASE WHEN n.month IS NULL THEN 'only_old' WHEN o.month IS NULL THEN 'only_new' ELSE 'differs' END AS status
FROM old o FULL OUTER JOIN new n
  ON o.old_release = n.old_release AND o.month = n.month AND o.office_code = n.office_code
 AND o.occupation_name = n.occupation_name AND o.metric_name = n.metric_name
WHERE o.month IS NULL OR n.month IS NULL OR o.value IS DISTINCT FROM n.value
