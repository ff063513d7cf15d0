"""Column expressions built from Spark's own functions: parsing, clean-up and keys."""
