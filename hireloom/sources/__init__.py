"""Data sources and sinks: input tables, raw files, search pages and output tables."""
