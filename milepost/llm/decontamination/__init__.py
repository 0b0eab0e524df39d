"""Detect benchmark contamination, including items with altered numbers, names or units."""
