-- The latest load of every export and month.
SELECT DISTINCT export_id, month, v1, v2, v3, v4, v5, loaded_at FROM trend_exports
QUALIFY rank() OVER (PARTITION BY export_id, month ORDER BY loaded_at DESC) = 1
