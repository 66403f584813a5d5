"""Column expressions: lenient parsing, tax ids, text, geometry and the business rules."""
