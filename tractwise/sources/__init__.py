"""Data I/O: source schemas, delimited files, catalog tables and persisted results."""
