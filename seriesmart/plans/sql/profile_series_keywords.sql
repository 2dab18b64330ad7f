-- Per export group and keyword of the calibrated series.
-- Reads the layers of shared/mart_layers.sql.
SELECT export_id, keyword, count(*)::BIGINT AS row_count, count(DISTINCT month)::BIGINT AS distinct_months,
       min(month) AS first_month, max(month) AS last_month
FROM calibrated GROUP BY export_id, keyword ORDER BY export_id, keyword
