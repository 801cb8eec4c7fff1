"""Column expressions for text, dates, JSON, keys and money. All of them run in the JVM."""
