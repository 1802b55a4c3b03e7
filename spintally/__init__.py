"""Listening KPIs for a music service, computed and kept up to date with Spark."""

__version__ = "0.1.0"
