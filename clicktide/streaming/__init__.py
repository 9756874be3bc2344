"""Structured Streaming operators, and utilities for replaying historical data through them."""
