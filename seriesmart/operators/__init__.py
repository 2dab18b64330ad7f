"""DataFrame-to-DataFrame operators: reshaping, calibration, release splicing, audits, cross-tabs."""
