"""Column expressions that use only native Spark functions and ignore the session time zone."""
