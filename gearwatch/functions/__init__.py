"""Builders for scalar Spark SQL expressions."""
