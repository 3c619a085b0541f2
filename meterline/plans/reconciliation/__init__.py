"""Reconciliation checks across the trip history, the topic and its two consumers."""
