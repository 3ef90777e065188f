"""Column expressions: pure ``Column -> Column`` builders that stay inside the JVM."""
