"""Jobs that upsert follow-up exports into stored tables."""
