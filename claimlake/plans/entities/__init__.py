"""The platform's seven entity tables, populated from its API documents."""
