"""Column expressions for roster values, using only built-in Spark functions."""
