-- Keys held by more than one row of the calibrated series and of the two marts.
-- Reads the layers of shared/mart_layers.sql.
SELECT 'calibrated_series' AS table_name, month, NULL::BIGINT AS year, NULL::VARCHAR AS data_source,
       family_id::VARCHAR AS scope, keyword_type AS category_type, keyword AS category, NULL::VARCHAR AS metric_name,
       count(*) AS row_count
FROM calibrated GROUP BY month, family_id, keyword_type, keyword HAVING count(*) > 1
UNION ALL
SELECT 'monthly_mart', month, NULL, data_source, scope, category_type, category, metric_name, count(*)
FROM monthly GROUP BY month, data_source, scope, category_type, category, metric_name HAVING count(*) > 1
UNION ALL
SELECT 'yearly_mart', NULL, year, data_source, scope, category_type, category, metric_name, count(*)
FROM yearly GROUP BY year, data_source, scope, category_type, category, metric_name HAVING count(*) > 1
