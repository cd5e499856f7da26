"""Column expressions for names, dates, flags, JSON and text. All of them run inside the JVM."""
