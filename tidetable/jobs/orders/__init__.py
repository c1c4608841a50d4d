"""Jobs that join and cogroup the order amount and order item streams."""
