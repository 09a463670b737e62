"""Column expressions. Each takes columns or column names and returns a column."""
