"""Sources and sinks: typed table scans, CSV exports and loads, catalog tables and views."""
