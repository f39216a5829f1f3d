"""Column expressions for raw text conversion, field splitting and the load calendar."""
