"""Column expressions for text, hours, dates and CSV."""
