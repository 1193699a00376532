"""Column expressions shared by the operators: number parsing, periods, labels."""
