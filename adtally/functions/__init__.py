"""Column expressions built only from native Spark functions, so rows are never serialized out of the JVM."""
