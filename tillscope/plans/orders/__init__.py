"""Order ingestion, pricing and validation."""
