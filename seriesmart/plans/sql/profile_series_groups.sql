-- Per keyword type and export group of the calibrated series.
-- Reads the layers of shared/mart_layers.sql.
SELECT keyword_type, export_id, count(*)::BIGINT AS row_count, count(DISTINCT keyword)::BIGINT AS distinct_keywords,
       count(DISTINCT month)::BIGINT AS distinct_months, min(month) AS first_month, max(month) AS last_month
FROM calibrated GROUP BY keyword_type, export_id ORDER BY keyword_type, export_id
