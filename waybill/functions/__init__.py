"""Column expressions: parsing, time arithmetic, delivery measures and JSON access."""
