"""Security audits for URLs, files and error messages."""
