"""Column expressions shared by the operators: geometry, parsing, seeded
randomness and parameter rules."""
