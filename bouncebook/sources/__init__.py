"""Reading the raw sources and storing the report."""
