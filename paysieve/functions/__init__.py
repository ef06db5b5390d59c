"""Column expressions: row-level logic that runs inside the JVM."""
