-- Yearly mean of each wide column per office and occupation.
WITH wide AS (
    SELECT month, year(month)::BIGINT AS year, office_code, occupation_name,
           max(CASE WHEN metric_name = '新規求人' THEN value END) AS new_job_openings,
           max(CASE WHEN metric_name = '有効求人' THEN value END) AS active_job_openings,
           max(CASE WHEN metric_name = '有効求人倍率' THEN value END) AS active_job_opening_to_applicant_ratio
    FROM indicator_obs GROUP BY month, office_code, occupation_name
)
SELECT year, office_code, occupation_name, avg(new_job_openings) AS new_job_openings,
       avg(active_job_openings) AS active_job_openings,
       avg(active_job_opening_to_applicant_ratio) AS active_job_opening_to_applicant_ratio
FROM wide GROUP BY year, office_code, occupation_name
