-- Row count of every raw table.
SELECT 'trend_exports' AS table_name, count(*)::BIGINT AS row_count FROM trend_exports
UNION ALL SELECT 'trend_groups', count(*)::BIGINT FROM trend_groups
UNION ALL SELECT 'trend_slots', count(*)::BIGINT FROM trend_slots
UNION ALL SELECT 'indicator_obs', count(*)::BIGINT FROM indicator_obs
UNION ALL SELECT 'release_periods', count(*)::BIGINT FROM release_periods
UNION ALL SELECT 'metric_master', count(*)::BIGINT FROM metric_master
UNION ALL SELECT 'workbook_files', count(*)::BIGINT FROM workbook_files
UNION ALL SELECT 'workbook_sheets', count(*)::BIGINT FROM workbook_sheets
UNION ALL SELECT 'sheet_cells', count(*)::BIGINT FROM sheet_cells
UNION ALL SELECT 'sheet_targets', count(*)::BIGINT FROM sheet_targets
UNION ALL SELECT 'entity_rows', count(*)::BIGINT FROM entity_rows
