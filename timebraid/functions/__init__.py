"""Column expressions for time arithmetic, the JSON wire format and the shop's business rules."""
