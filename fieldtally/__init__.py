"""Data quality and indicator reporting for monthly team submissions, on Apache Spark."""

__version__ = "0.1.0"
