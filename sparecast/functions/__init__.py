"""Column expressions: dates, numbers, forecast errors and series labels."""
