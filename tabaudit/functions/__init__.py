"""Column expressions for cleaning and parsing raw cells: text, numbers, dates, identifiers and names."""
