"""Monitoring and analytics for trading telemetry, on Spark."""

__version__ = "0.1.0"
