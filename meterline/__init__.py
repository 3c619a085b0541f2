"""Replay, ingest, clean and analyse taxi trip records on Apache Spark."""

__version__ = "0.1.0"
