-- The lag at which each search series and the demand for IT staff change most alike.
-- Reads the layers of shared/mart_layers.sql.
, searches AS (
    SELECT export_id, keyword, year(month) * 12 + month(month) AS number, avg(trend_value) AS value FROM staged GROUP BY ALL
),
search_changes AS (
    SELECT a.export_id, a.keyword, a.number, a.value - b.value AS change
    FROM searches a JOIN searches b ON b.export_id = a.export_id AND b.keyword = a.keyword AND b.number = a.number - 12
),
offices AS (
    SELECT metric_name, office_code, year(month) * 12 + month(month) AS number, max(value) AS value
    FROM staged_indicators WHERE month BETWEEN DATE '2013-01-01' AND DATE '2025-12-31' GROUP BY ALL
),
demand_changes AS (
    SELECT a.metric_name, a.number, avg(a.value - b.value) AS change
    FROM offices a JOIN offices b ON b.metric_name = a.metric_name AND b.office_code = a.office_code AND b.number = a.number - 12
    WHERE a.value - b.value IS NOT NULL GROUP BY a.metric_name, a.number
),
lags AS (
    SELECT s.export_id, s.keyword, d.metric_name, (d.number - s.number)::INTEGER AS lag,
           corr(s.change, d.change) AS correlation, count(*) AS month_count
    FROM search_changes s JOIN demand_changes d ON d.number - s.number BETWEEN -12 AND 12
    GROUP BY s.export_id, s.keyword, d.metric_name, d.number - s.number
    HAVING count(*) >= 24 AND min(s.change) < max(s.change) AND min(d.change) < max(d.change)
)
SELECT export_id, keyword, metric_name, lag, correlation, month_count FROM lags
QUALIFY row_number() OVER (PARTITION BY export_id, keyword, metric_name ORDER BY abs(correlation) DESC, abs(lag), lag DESC) = 1
