"""Column expressions for wall-clock time, exact rounding and number formatting."""
