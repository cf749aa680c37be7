"""Click prediction and offer ranking on Apache Spark."""

__version__ = "0.1.0"
