"""Spark pipelines for buoy observations and wave forecasts, from ingestion to error metrics."""

__version__ = "0.1.0"
