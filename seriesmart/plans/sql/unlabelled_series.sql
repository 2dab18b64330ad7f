-- Export columns with values but no lookup label.
WITH cells AS (
    SELECT export_id, slot FROM (
        SELECT export_id, 1 AS slot, v1 AS value FROM trend_exports
        UNION ALL SELECT export_id, 2, v2 FROM trend_exports
        UNION ALL SELECT export_id, 3, v3 FROM trend_exports
        UNION ALL SELECT export_id, 4, v4 FROM trend_exports
        UNION ALL SELECT export_id, 5, v5 FROM trend_exports
    ) WHERE value IS NOT NULL
)
SELECT c.export_id, c.slot, count(*)::BIGINT AS cell_count
FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM trend_slots s WHERE s.export_id = c.export_id AND s.slot = c.slot)
GROUP BY c.export_id, c.slot
