"""Data sources and sinks: CSV directories, datasets and the warehouse."""
