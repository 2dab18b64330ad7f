-- Yearly search interest per beginner query and family.
-- Reads the layers of shared/mart_layers.sql.
SELECT year, scope, category, value FROM yearly
WHERE data_source = 'google_trends' AND category_type = 'beginner_query'
