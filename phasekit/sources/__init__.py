"""Reading, cleaning and writing the workforce extracts."""
