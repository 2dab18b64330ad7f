-- Yearly means of the monthly mart.
-- Reads the layers of shared/mart_layers.sql.
SELECT * FROM yearly
