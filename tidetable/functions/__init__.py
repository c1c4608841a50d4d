"""Column expressions: time arithmetic, mergeable aggregates, column definitions and text records."""
