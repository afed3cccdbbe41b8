"""Column expressions shared by the operators: time, text and hashing."""
