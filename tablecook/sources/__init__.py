"""Data sources and sinks: raw folders, stored tables, export slices and databases."""
