"""Column expressions and distribution functions used across the jobs."""
