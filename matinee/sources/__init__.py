"""Data I/O: table schemas, CSV files, versioned outputs and shared scratch space."""
