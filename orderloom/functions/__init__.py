"""Column expressions for parsing and formatting feed values, using only built-in Spark functions."""
