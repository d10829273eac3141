"""Data sources and sinks: warehouse directories, published tables, files and databases."""
