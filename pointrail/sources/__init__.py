"""Data sources and sinks: input tables, topics, output tables and the archive."""
