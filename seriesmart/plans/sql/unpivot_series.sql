-- One row per non-null export cell, all months.
SELECT export_id, month, slot, value, loaded_at FROM (
    SELECT export_id, month, 1 AS slot, v1 AS value, loaded_at FROM trend_exports
    UNION ALL SELECT export_id, month, 2, v2, loaded_at FROM trend_exports
    UNION ALL SELECT export_id, month, 3, v3, loaded_at FROM trend_exports
    UNION ALL SELECT export_id, month, 4, v4, loaded_at FROM trend_exports
    UNION ALL SELECT export_id, month, 5, v5, loaded_at FROM trend_exports
) WHERE value IS NOT NULL
