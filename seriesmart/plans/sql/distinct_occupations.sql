-- Distinct occupation names with their row counts.
SELECT occupation_name, count(*)::BIGINT AS row_count FROM indicator_obs GROUP BY occupation_name
