"""Column expressions shared by all operators, implemented with built-in Spark functions."""
