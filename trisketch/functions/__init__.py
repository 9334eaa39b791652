"""Column expressions for hashing, line parsing and sketch arithmetic, using only Spark built-ins."""
