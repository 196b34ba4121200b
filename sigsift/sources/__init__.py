"""Readers and writers for event tables, CSV exports, saved models and published results."""
