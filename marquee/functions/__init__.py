"""Column expressions shared by the operators: line parsing, exact rounding and small helpers."""
