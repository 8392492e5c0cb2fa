"""Column expressions for dates and text."""
