"""Structured Streaming jobs that keep features, labels, scores and models up to date."""
