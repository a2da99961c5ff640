"""Analytics for a coach operator's trips, maintenance and finance records, on Apache Spark."""

__version__ = "0.1.0"
