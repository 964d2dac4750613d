"""Batch jobs that apply operators to input tables and write the results."""
