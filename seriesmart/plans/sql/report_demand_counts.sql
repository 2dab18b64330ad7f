-- Yearly new and active job openings per office.
-- Reads the layers of shared/mart_layers.sql.
SELECT year, scope, metric_name, unit, value FROM yearly
WHERE data_source = 'estat' AND metric_name IN ('新規求人', '有効求人')
