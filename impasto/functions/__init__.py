"""Column functions. Each takes column names or SQL expression strings and returns a Column."""
