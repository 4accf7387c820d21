"""Column expressions and calendar helpers, all built from Spark built-ins."""
