"""Helpers for building row-level Spark SQL expressions."""
