"""Column expressions used by the rules and reports. All are built-in Spark functions."""
