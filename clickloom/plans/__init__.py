"""Batch jobs, from raw tables to ranked offers, and the pipeline that runs them in order."""
