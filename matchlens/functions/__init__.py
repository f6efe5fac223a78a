"""Column expressions: name cleaning, results, points and formats."""
