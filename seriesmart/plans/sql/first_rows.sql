-- The thirty earliest wide rows.
WITH wide AS (
    SELECT month, year(month)::BIGINT AS year, office_code, occupation_name,
           max(CASE WHEN metric_name = '新規求人' THEN value END) AS new_job_openings,
           max(CASE WHEN metric_name = '有効求人' THEN value END) AS active_job_openings,
           max(CASE WHEN metric_name = '有効求人倍率' THEN value END) AS active_job_opening_to_applicant_ratio
    FROM indicator_obs GROUP BY month, office_code, occupation_name
)
SELECT * FROM wide ORDER BY month ASC NULLS LAST, office_code ASC NULLS LAST, occupation_name ASC NULLS LAST LIMIT 30
