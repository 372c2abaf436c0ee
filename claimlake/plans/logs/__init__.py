"""Worker JSON logs: the log table, log search and error classification."""
