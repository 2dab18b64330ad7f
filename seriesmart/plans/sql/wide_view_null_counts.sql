-- Rows and nulls per column of the wide indicator view.
WITH wide AS (
    SELECT month, year(month)::BIGINT AS year, office_code, occupation_name,
           max(CASE WHEN metric_name = '新規求人' THEN value END) AS openings,
           max(CASE WHEN metric_name = '有効求人' THEN value END) AS active,
           max(CASE WHEN metric_name = '有効求人倍率' THEN value END) AS ratio
    FROM indicator_obs GROUP BY month, office_code, occupation_name
)
SELECT count(*) AS total_rows, sum((month IS NULL)::BIGINT)::BIGINT AS month_nulls,
       sum((year IS NULL)::BIGINT)::BIGINT AS year_nulls, sum((office_code IS NULL)::BIGINT)::BIGINT AS office_code_nulls,
       sum((occupation_name IS NULL)::BIGINT)::BIGINT AS occupation_name_nulls,
       sum((openings IS NULL)::BIGINT)::BIGINT AS new_job_openings_nulls,
       sum((active IS NULL)::BIGINT)::BIGINT AS active_job_openings_nulls, sum((ratio IS NULL)::BIGINT)::BIGINT AS ratio_nulls
FROM wide
