"""Analytics for the telemetry and configuration of a router fleet, on Apache Spark."""

__version__ = "0.1.0"
