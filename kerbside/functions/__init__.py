"""Column expressions: event-time, position and number parsing, seeded Poisson draws."""
