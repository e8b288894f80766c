"""Column expressions for parsing manually entered cells: text, names, numbers and dates."""
