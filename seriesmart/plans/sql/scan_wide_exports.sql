-- Wide export rows, unchanged.
SELECT export_id, month, v1, v2, v3, v4, v5, loaded_at FROM trend_exports
