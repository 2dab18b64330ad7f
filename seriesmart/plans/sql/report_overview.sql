-- Years covered, sources and rows of the yearly mart.
-- Reads the layers of shared/mart_layers.sql.
SELECT min(year) AS first_year, max(year) AS last_year, count(DISTINCT data_source)::BIGINT AS source_count,
       count(*)::BIGINT AS row_count FROM yearly
