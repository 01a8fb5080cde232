"""Table schemas, table loading and CSV extracts."""
