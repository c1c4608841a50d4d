"""Jobs that consume a message topic."""
