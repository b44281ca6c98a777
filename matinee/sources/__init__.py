"""Data sources and sinks: raw extracts, published tables and intermediate results."""
