"""Readers and writers for sensor tables, CSV exports, job outputs and saved models."""
