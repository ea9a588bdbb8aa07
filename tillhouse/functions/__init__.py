"""Column expressions for parsing, cleaning and business rules. All of them run inside the JVM."""
