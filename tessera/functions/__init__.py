"""Column expressions: tokenisers, n-gram builders, size and time parsing,
and report formatting. All are built-in Spark expressions, so they run inside
the JVM's generated code instead of a Python worker."""
