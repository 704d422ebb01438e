"""Column expressions for dates, genres and scores. All run natively in the JVM."""
