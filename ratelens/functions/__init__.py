"""Column expressions shared by operators: seeded hashing, text parsing, dates."""
