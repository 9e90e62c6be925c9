"""Column expressions shared by the operators: changes, names, dates, text."""
