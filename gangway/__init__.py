"""Batch and streaming Spark jobs for a cruise booking site."""

__version__ = "0.1.0"
