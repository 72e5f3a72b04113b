"""Column expressions that use only Spark's built-in functions, so they run inside the JVM."""
