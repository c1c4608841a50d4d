"""Data sources: stored datasets, text files, databases, message topics and custom sources."""
