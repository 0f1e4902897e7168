"""Sources and sinks: datasets, CSV files, stored tables, the web and the model service."""
