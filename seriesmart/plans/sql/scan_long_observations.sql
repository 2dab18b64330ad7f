-- Long observations, unchanged.
SELECT month, office_code, occupation_name, metric_name, value, unit, source_file FROM indicator_obs
