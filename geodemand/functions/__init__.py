"""Column expressions for distances, timestamps and missing-value checks."""
