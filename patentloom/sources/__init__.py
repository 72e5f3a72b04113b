"""Data I/O: schema definitions, input tables, raw files and saved tables."""
