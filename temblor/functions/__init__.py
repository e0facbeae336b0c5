"""Column expressions shared by the operators: JSON leaves, numbers, text, time, geometry."""
