"""Batch and streaming Spark analytics for clickstream, payment and sign-in data."""

__version__ = "0.1.0"
