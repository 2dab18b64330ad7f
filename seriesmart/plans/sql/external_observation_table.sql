-- Every stored observation, with the month as text.
SELECT strftime(month, '%Y-%m-%d') AS month, office_code, occupation_name, metric_name, value, unit, source_file
FROM indicator_obs
