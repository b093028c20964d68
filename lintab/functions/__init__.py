"""Column expressions used across the library; all evaluate inside the JVM."""
