"""Column expressions for cleaning text and parsing numbers and dates. All run inside the JVM."""
