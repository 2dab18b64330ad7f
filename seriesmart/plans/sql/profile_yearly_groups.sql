-- Per source and category type of the yearly mart: rows, categories, metrics and years.
-- Reads the layers of shared/mart_layers.sql.
SELECT data_source, category_type, count(*) AS row_count, count(DISTINCT category) AS distinct_categories,
       count(DISTINCT metric_name) AS distinct_metrics, min(year) AS first_year, max(year) AS last_year
FROM yearly GROUP BY data_source, category_type ORDER BY data_source, category_type
