"""Column expressions shared by several jobs; all run inside the JVM (no Python UDFs)."""
