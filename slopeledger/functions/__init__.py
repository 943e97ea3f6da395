"""Column expressions for money, dates, text and uploaded JSON, all evaluated in the JVM."""
