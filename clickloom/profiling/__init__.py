"""Data profiling and quality checks for the raw tables."""
