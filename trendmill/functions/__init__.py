"""Column expressions for cleaning text, numbers and dates, and for row-to-row price changes."""
