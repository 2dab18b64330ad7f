-- The monthly and yearly marts profiled side by side.
-- Reads the layers of shared/mart_layers.sql.
SELECT 'monthly_mart' AS table_name, count(*)::BIGINT AS row_count,
       count(DISTINCT data_source)::BIGINT AS distinct_sources, count(DISTINCT category_type)::BIGINT AS distinct_category_types,
       count(DISTINCT category)::BIGINT AS distinct_categories, count(DISTINCT metric_name)::BIGINT AS distinct_metrics,
       count(DISTINCT year)::BIGINT AS distinct_years, count(DISTINCT month)::BIGINT AS distinct_months,
       min(month) AS first_month, max(month) AS last_month
FROM monthly
UNION ALL
SELECT 'yearly_mart', count(*)::BIGINT, count(DISTINCT data_source)::BIGINT, count(DISTINCT category_type)::BIGINT,
       count(DISTINCT category)::BIGINT, count(DISTINCT metric_name)::BIGINT, count(DISTINCT year)::BIGINT,
       NULL::BIGINT, NULL::DATE, NULL::DATE
FROM yearly
