"""Column-to-column functions: CSV splitting, dates and instants, text and paths."""
