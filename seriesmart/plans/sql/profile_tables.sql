-- Rows, distinct months and span of each raw, staging and mart layer table.
-- Reads the layers of shared/mart_layers.sql.
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN distinct_months END AS distinct_months, first_month, last_month
FROM (
    SELECT 'raw_exports' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT month)::BIGINT AS distinct_months,
           min(month) AS first_month, max(month) AS last_month
    FROM trend_exports WHERE month BETWEEN DATE '2013-01-01' AND DATE '2025-12-01'
    UNION ALL SELECT 'raw_indicators', count(*), count(DISTINCT month), min(month), max(month) FROM indicator_obs
    UNION ALL SELECT 'staged_series', count(*), count(DISTINCT month), min(month), max(month) FROM staged
    UNION ALL SELECT 'calibrated_series', count(*), count(DISTINCT month), min(month), max(month) FROM calibrated
    UNION ALL SELECT 'staged_indicators', count(*), count(DISTINCT month), min(month), max(month) FROM staged_indicators
    UNION ALL SELECT 'monthly_mart', count(*), count(DISTINCT month), min(month), max(month) FROM monthly
)
