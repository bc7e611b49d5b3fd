"""Ingest, score and analyse forum posts and comments on Apache Spark."""

__version__ = "0.2.0"
