"""Data I/O: declared schemas, landed API responses, CSV files and the warehouse."""
