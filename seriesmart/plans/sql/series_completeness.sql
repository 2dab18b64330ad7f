-- Years of a staged series with other than twelve distinct months.
WITH staged AS (
    SELECT c.month, c.export_id, g.family_id, g.role, c.keyword, c.keyword_type, c.trend_value,
           coalesce(c.keyword = g.anchor_keyword AND c.keyword_type = 'role_name', false) AS is_anchor
    FROM (
        SELECT e.export_id, e.month, s.keyword, s.keyword_type,
               CASE s.slot WHEN 1 THEN e.v1 WHEN 2 THEN e.v2 WHEN 3 THEN e.v3 WHEN 4 THEN e.v4 WHEN 5 THEN e.v5 END AS trend_value
        FROM trend_exports e JOIN trend_slots s ON s.export_id = e.export_id
        WHERE e.month BETWEEN DATE '2013-01-01' AND DATE '2025-12-01'
    ) c LEFT JOIN trend_groups g ON g.export_id = c.export_id
    WHERE c.trend_value IS NOT NULL
)
SELECT export_id, keyword, year(month)::BIGINT AS year, count(DISTINCT month)::BIGINT AS month_count
FROM staged GROUP BY export_id, keyword, year(month)
HAVING count(DISTINCT month) <> 12
