"""Anomaly detectors (density models and window autoencoders) and their training routines."""
