-- Distinct metric and unit pairs.
SELECT DISTINCT metric_name, unit FROM indicator_obs
