-- Classical multiplicative decomposition of every spliced indicator series.
WITH spliced AS (
    SELECT o.month, o.office_code, regexp_replace(o.occupation_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS occupation_name, o.metric_name, o.value
    FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
),
monthly AS (
    SELECT month, office_code, occupation_name, metric_name, max(value) AS value
    FROM spliced WHERE value IS NOT NULL GROUP BY ALL
),
weighted AS (
    SELECT a.month, a.office_code, a.occupation_name, a.metric_name, any_value(a.value) AS value,
           CASE WHEN count(*) = 13
                THEN sum(b.value * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 1 ELSE 2 END) / 24 END AS trend
    FROM monthly a JOIN monthly b USING (office_code, occupation_name, metric_name)
    WHERE abs(datediff('month', a.month, b.month)) <= 6
    GROUP BY a.month, a.office_code, a.occupation_name, a.metric_name
),
raw_factors AS (
    SELECT office_code, occupation_name, metric_name, month(month) AS number, avg(value / trend) AS raw_factor
    FROM weighted WHERE trend > 0 GROUP BY ALL
),
factors AS (
    SELECT *, CASE WHEN count(*) OVER series = 12 THEN raw_factor / nullif(avg(raw_factor) OVER series, 0) END AS seasonal_factor
    FROM raw_factors WINDOW series AS (PARTITION BY office_code, occupation_name, metric_name)
)
SELECT w.month, w.office_code, w.occupation_name, w.metric_name, w.value, w.trend, f.seasonal_factor,
       w.value / nullif(f.seasonal_factor, 0) AS adjusted_value
FROM weighted w LEFT JOIN factors f
  ON f.office_code = w.office_code AND f.occupation_name = w.occupation_name AND f.metric_name = w.metric_name
 AND f.number = month(w.month)
