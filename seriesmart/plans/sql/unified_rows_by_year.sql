-- Rows of the unified view per calendar year.
SELECT year(month)::BIGINT AS year, count(*)::BIGINT AS row_count FROM indicator_obs GROUP BY year(month)
