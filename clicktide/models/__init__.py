"""Predictive models trained on the earlier part of the event history."""
