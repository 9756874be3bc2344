"""Sinks that tolerate task, micro-batch and job retries."""
