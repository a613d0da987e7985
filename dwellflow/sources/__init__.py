"""Data sources and sinks: table directories, message topics and CSV files."""
