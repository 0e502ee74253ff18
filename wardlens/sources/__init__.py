"""Data I/O: declared schemas, table folders, raw files, snapshots and stored tables."""
