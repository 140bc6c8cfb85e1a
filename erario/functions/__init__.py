"""Column expressions for cleaning and parsing codes, names, numbers and dates."""
