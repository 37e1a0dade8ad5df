"""Sources and sinks: folders, delivered files, input tables and the warehouse."""
