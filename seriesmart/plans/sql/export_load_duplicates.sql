-- Export months with more than one row: rows, distinct loads, and whether all rows agree.
SELECT export_id, month, count(*)::BIGINT AS row_count, count(DISTINCT loaded_at)::BIGINT AS load_count,
       count(DISTINCT (v1, v2, v3, v4, v5)) = 1 AS identical
FROM trend_exports GROUP BY export_id, month HAVING count(*) > 1
