"""Jobs that copy attachments into the lake and process the outcome of each transfer attempt."""
