"""Data sources and sinks: input tables, delimited files, stored tables and models."""
