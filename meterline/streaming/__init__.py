"""Structured Streaming jobs on the trip topic. Each can be stopped and restarted at any point."""
