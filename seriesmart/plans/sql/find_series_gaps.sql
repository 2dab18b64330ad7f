-- Unbroken runs of months of 2013-01..2025-12 without a row, per search and indicator series.
WITH spliced AS (
    SELECT o.month, o.office_code, regexp_replace(o.occupation_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS occupation_name, o.metric_name, o.value
    FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
),
calendar AS (
    SELECT unnest(generate_series(DATE '2013-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
),
series_months AS (
    SELECT DISTINCT 'google_trends' AS data_source, e.export_id::VARCHAR AS scope, s.keyword AS category,
           '検索関心指数' AS metric_name, date_trunc('month', e.month)::DATE AS month
    FROM trend_exports e JOIN trend_slots s ON s.export_id = e.export_id
    WHERE e.month BETWEEN DATE '2013-01-01' AND DATE '2025-12-01'
      AND CASE s.slot WHEN 1 THEN e.v1 WHEN 2 THEN e.v2 WHEN 3 THEN e.v3 WHEN 4 THEN e.v4 WHEN 5 THEN e.v5 END IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'estat', office_code, occupation_name, metric_name, date_trunc('month', month)::DATE
    FROM spliced WHERE month BETWEEN DATE '2013-01-01' AND DATE '2025-12-31'
),
missing AS (
    SELECT data_source, scope, category, metric_name, c.month
    FROM (SELECT DISTINCT data_source, scope, category, metric_name FROM series_months) CROSS JOIN calendar c
    EXCEPT
    SELECT data_source, scope, category, metric_name, month FROM series_months
),
islands AS (
    SELECT *, year(month) * 12 + month(month)
              - row_number() OVER (PARTITION BY data_source, scope, category, metric_name ORDER BY month) AS island
    FROM missing
)
SELECT data_source, scope, category, metric_name, min(month) AS first_month, max(month) AS last_month, count(*) AS month_count
FROM islands GROUP BY data_source, scope, category, metric_name, island
