"""Sources and sinks: tables, files, message topics, relational imports and the catalog."""
