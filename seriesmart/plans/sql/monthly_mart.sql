-- Calibrated search interest and staged indicators in one long monthly table.
-- Reads the layers of shared/mart_layers.sql.
SELECT * FROM monthly
