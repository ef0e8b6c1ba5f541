"""Column expressions shared by the operators. All run inside Spark's JVM (no Python UDFs)."""
