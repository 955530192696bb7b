"""Column expressions for parsing trade text and printing report values."""
