"""Customer and product history: change feed merges and point-in-time queries."""
