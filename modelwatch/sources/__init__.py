"""Schema definitions and I/O for files, uploads, models and keyed tables."""
