"""Sources and sinks: feed tables, CSV files, raw CSV lines, writers."""
