"""Jobs that process vehicle position reports."""
