"""Data quality reports for the estimate stream: duplicates, volumes, latency and schema drift."""
