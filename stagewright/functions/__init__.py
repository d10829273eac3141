"""Column expressions for date arithmetic, monetary totals and row serialization."""
