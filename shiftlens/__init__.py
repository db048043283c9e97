"""Staffing analytics for weekly outlet rosters, on Apache Spark."""

__version__ = "0.1.0"
