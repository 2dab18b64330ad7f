-- Violation counts of the grain and completeness checks on every layer.
-- Reads the layers of shared/mart_layers.sql.
SELECT 'duplicate_keys' AS check_name, 'staged_series' AS table_name, count(*)::BIGINT AS violations
FROM (SELECT 1 FROM staged GROUP BY month, export_id, keyword HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_keys', 'staged_indicators', count(*)::BIGINT
FROM (SELECT 1 FROM staged_indicators GROUP BY month, office_code, occupation_name, metric_name HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_keys', 'monthly_mart', count(*)::BIGINT
FROM (SELECT 1 FROM monthly GROUP BY month, data_source, scope, category_type, category, metric_name HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_keys', 'yearly_mart', count(*)::BIGINT
FROM (SELECT 1 FROM yearly GROUP BY year, data_source, scope, category_type, category, metric_name HAVING count(*) > 1)
UNION ALL
SELECT 'incomplete_years', 'staged_series', count(*)::BIGINT
FROM (SELECT 1 FROM staged GROUP BY export_id, keyword, year(month) HAVING count(DISTINCT month) <> 12)
UNION ALL
SELECT 'incomplete_years', 'staged_indicators', count(*)::BIGINT
FROM (SELECT 1 FROM staged_indicators GROUP BY office_code, occupation_name, metric_name, year(month)
      HAVING count(DISTINCT month) <> 12)
