"""Failure recovery: delayed retries, dead-letter queues (DLQs) and replay."""
