"""Column expressions for cleaning captured values (numbers, dates, labels, markers)."""
