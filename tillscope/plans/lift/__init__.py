"""Promotional sales lift analysis."""
