"""Sources and sinks: raw tables, CSV files, catalog tables, JDBC and load marks."""
