"""Column expressions used across the report (all built-in Spark functions)."""
