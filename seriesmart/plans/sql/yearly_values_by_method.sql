-- Yearly values, each metric by the method of the metric master, AVG where it has none.
-- Reads the layers of shared/mart_layers.sql.
SELECT m.year, m.data_source, m.scope, m.category_type, m.category, m.metric_name,
       CASE WHEN coalesce(any_value(a.aggregation_method), 'AVG') = 'SUM' THEN sum(m.value) ELSE avg(m.value) END AS value,
       coalesce(any_value(a.aggregation_method), 'AVG') AS aggregation_method, m.unit
FROM monthly m LEFT JOIN metric_master a ON a.metric_name = m.metric_name
GROUP BY m.year, m.data_source, m.scope, m.category_type, m.category, m.metric_name, m.unit
