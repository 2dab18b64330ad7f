-- Rows per release and metric.
SELECT source_file, metric_name, count(*)::BIGINT AS row_count FROM indicator_obs GROUP BY source_file, metric_name
