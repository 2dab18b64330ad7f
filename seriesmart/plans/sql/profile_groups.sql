-- Per source and category type of the monthly mart: rows, categories, months and span.
-- Reads the layers of shared/mart_layers.sql.
SELECT data_source, category_type, count(*)::BIGINT AS row_count, count(DISTINCT category)::BIGINT AS distinct_categories,
       count(DISTINCT month)::BIGINT AS distinct_months, min(month) AS first_month, max(month) AS last_month
FROM monthly GROUP BY data_source, category_type ORDER BY data_source, category_type
