-- Export cells with their lookup labels; unlabelled cells drop out.
WITH cells AS (
    SELECT export_id, month, slot, value FROM (
        SELECT export_id, month, 1 AS slot, v1 AS value FROM trend_exports
        UNION ALL SELECT export_id, month, 2, v2 FROM trend_exports
        UNION ALL SELECT export_id, month, 3, v3 FROM trend_exports
        UNION ALL SELECT export_id, month, 4, v4 FROM trend_exports
        UNION ALL SELECT export_id, month, 5, v5 FROM trend_exports
    ) WHERE value IS NOT NULL
)
SELECT c.export_id, c.month, c.slot, s.keyword, s.keyword_type, c.value
FROM cells c JOIN trend_slots s ON s.export_id = c.export_id AND s.slot = c.slot
