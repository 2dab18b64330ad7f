-- Per office and metric of the staged indicators.
-- Reads the layers of shared/mart_layers.sql.
SELECT office_code, metric_name, count(*)::BIGINT AS row_count, count(DISTINCT month)::BIGINT AS distinct_months,
       min(month) AS first_month, max(month) AS last_month
FROM staged_indicators GROUP BY office_code, metric_name ORDER BY office_code, metric_name
