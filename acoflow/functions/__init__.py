"""Column-level rules shared by the operators."""
