"""Incremental table updates from newly delivered files and re-exports. Every step is idempotent."""
