-- Factor of each rescaled group: its family's base anchor mean over its own.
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
),
means AS (
    SELECT export_id, count(*) AS anchor_rows, avg(trend_value::DOUBLE) AS anchor_mean
    FROM staged WHERE is_anchor GROUP BY export_id
),
group_means AS (
    SELECT g.export_id, g.family_id, g.role, m.anchor_rows, m.anchor_mean
    FROM trend_groups g LEFT JOIN means m ON m.export_id = g.export_id
),
family_base AS (
    SELECT family_id, min(export_id) AS base_export_id, arg_min(anchor_mean, export_id) AS base_mean
    FROM group_means WHERE role = 'base' GROUP BY family_id
),
rescaled AS (
    SELECT r.export_id, r.family_id, b.base_export_id, b.base_mean, r.anchor_mean AS group_mean,
           CASE WHEN r.anchor_mean <> 0 AND isfinite(b.base_mean / r.anchor_mean) THEN b.base_mean / r.anchor_mean END AS factor
    FROM group_means r LEFT JOIN family_base b ON b.family_id = r.family_id
    WHERE r.role = 'rescaled'
),
factors AS (
    SELECT g.export_id, g.role,
           CASE WHEN g.role IN ('base', 'standalone') THEN 1.0::DOUBLE WHEN g.role = 'rescaled' THEN r.factor END AS adjustment_factor
    FROM trend_groups g LEFT JOIN rescaled r ON r.export_id = g.export_id
)
SELECT export_id, family_id, base_export_id, base_mean, group_mean, factor FROM rescaled
