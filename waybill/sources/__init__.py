"""Sources and sinks: the message log, the landing folder, stored tables."""
