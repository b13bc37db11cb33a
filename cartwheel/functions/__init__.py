"""Column expressions: code cleaning, day codes as dates, text rendering."""
