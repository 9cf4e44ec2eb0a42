"""Readers and writers for input tables, delivered CSV files and stored results."""
