"""Workers: Structured Streaming queries with exactly-once writes to multiple tables."""
