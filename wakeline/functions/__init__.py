"""Column expressions: great-circle distance, grid cells, message times, id rules."""
