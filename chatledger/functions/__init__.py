"""Column expressions. All of them run in the JVM, without a Python worker."""
