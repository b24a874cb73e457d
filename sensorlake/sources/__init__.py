"""Sources and sinks: CSV lines, JSON messages and the reading store."""
