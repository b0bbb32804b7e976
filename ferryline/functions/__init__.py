"""Column expressions: CSV cells, routing rules and principals."""
