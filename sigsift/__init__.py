"""Separate signal from background in large tables of labeled events, with Spark."""

__version__ = "0.1.0"
