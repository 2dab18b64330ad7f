-- Monthly head counts of all offices together; openings per applicant from the totals.
WITH spliced AS (
    SELECT o.month, o.office_code, regexp_replace(o.occupation_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS occupation_name, o.metric_name, o.value
    FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
),
offices AS (
    SELECT month, occupation_name, office_code,
           max(value) FILTER (metric_name = '新規求人') AS new_openings,
           max(value) FILTER (metric_name = '有効求人') AS openings,
           max(value) FILTER (metric_name = '新規求職') AS new_applicants,
           max(value) FILTER (metric_name = '有効求職') AS applicants
    FROM spliced GROUP BY month, occupation_name, office_code
)
SELECT month, occupation_name, sum(new_openings) AS new_job_openings, sum(openings) AS active_job_openings,
       sum(new_applicants) AS new_job_applicants, sum(applicants) AS active_job_applicants,
       sum(openings) FILTER (applicants IS NOT NULL)
           / nullif(sum(applicants) FILTER (openings IS NOT NULL), 0) AS active_job_opening_to_applicant_ratio,
       count(*) AS office_count
FROM offices GROUP BY month, occupation_name
