-- Row counts of the five rebuilt layers.
-- Reads the layers of shared/mart_layers.sql.
SELECT 'staged_series' AS table_name, count(*)::BIGINT AS row_count FROM staged
UNION ALL SELECT 'calibrated_series', count(*)::BIGINT FROM calibrated
UNION ALL SELECT 'staged_indicators', count(*)::BIGINT FROM staged_indicators
UNION ALL SELECT 'monthly_mart', count(*)::BIGINT FROM monthly
UNION ALL SELECT 'yearly_mart', count(*)::BIGINT FROM yearly
