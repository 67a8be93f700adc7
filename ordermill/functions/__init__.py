"""Column expressions that define the shop's business rules for money, time, text and JSON values."""
