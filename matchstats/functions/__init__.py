"""Column expressions shared by the analyses (all JVM-side, no Python UDFs)."""
