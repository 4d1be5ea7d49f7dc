"""Column expressions: each returns a native Spark ``Column``."""
