"""Structured Streaming jobs that read files from landing directories."""
