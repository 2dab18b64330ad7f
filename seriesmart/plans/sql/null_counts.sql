-- Total rows and nulls per column, in one pass.
SELECT count(*)::BIGINT AS total_rows,
       sum(CASE WHEN month IS NULL THEN 1 ELSE 0 END)::BIGINT AS month_nulls,
       sum(CASE WHEN office_code IS NULL THEN 1 ELSE 0 END)::BIGINT AS office_code_nulls,
       sum(CASE WHEN occupation_name IS NULL THEN 1 ELSE 0 END)::BIGINT AS occupation_name_nulls,
       sum(CASE WHEN metric_name IS NULL THEN 1 ELSE 0 END)::BIGINT AS metric_name_nulls,
       sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END)::BIGINT AS value_nulls,
       sum(CASE WHEN unit IS NULL THEN 1 ELSE 0 END)::BIGINT AS unit_nulls,
       sum(CASE WHEN source_file IS NULL THEN 1 ELSE 0 END)::BIGINT AS source_file_nulls
FROM indicator_obs
