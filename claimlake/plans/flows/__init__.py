"""End-to-end flows for each domain, and validation of both raw streams."""
