"""Column expressions, join helpers, and the Arrow UDFs for pixel work."""
