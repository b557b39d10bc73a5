"""Spark pipelines that turn daily CSV device telemetry into validated readings and daily metrics."""

__version__ = "0.1.0"
