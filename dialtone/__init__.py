"""Validate, clean, store and analyse outbound call records on Apache Spark."""

__version__ = "0.1.0"
