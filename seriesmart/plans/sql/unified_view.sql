-- Every observation with its calendar year, nothing filtered.
SELECT month, year(month)::BIGINT AS year, office_code, occupation_name, metric_name, value, unit, source_file
FROM indicator_obs
