"""Build rankings, submissions and summaries from scores."""
