"""Domain-independent utilities for processing large and skewed datasets."""
