"""Data sources and sinks: input tables, stored tables and the JSON profile tree."""
