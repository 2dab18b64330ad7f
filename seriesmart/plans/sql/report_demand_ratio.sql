-- Yearly openings-per-applicant ratio per office.
-- Reads the layers of shared/mart_layers.sql.
SELECT year, scope, unit, value FROM yearly
WHERE data_source = 'estat' AND metric_name = '有効求人倍率'
