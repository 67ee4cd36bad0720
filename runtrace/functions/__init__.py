"""Column expressions and per-run ordering helpers shared by the operators."""
