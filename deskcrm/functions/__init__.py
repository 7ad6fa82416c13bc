"""Column expressions for the business lookups of the products."""
