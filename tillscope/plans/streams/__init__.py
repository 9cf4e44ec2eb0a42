"""Jobs that backfill streaming queries from stored tables."""
