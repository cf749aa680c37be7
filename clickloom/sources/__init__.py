"""Read input tables and persist outputs and intermediate results."""
