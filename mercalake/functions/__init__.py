"""Column expressions used across the feeds; all run inside the JVM (no Python UDFs)."""
