"""Sources and sinks: archive tables, edge files, line streams and persisted results."""
