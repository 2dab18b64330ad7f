-- The yearly mart, as stored and read back.
-- Reads the layers of shared/mart_layers.sql.
SELECT * FROM yearly
