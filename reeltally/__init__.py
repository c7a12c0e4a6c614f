"""Spark ingestion, reporting, analytics and models for a movie rating service."""

__version__ = "0.1.0"
