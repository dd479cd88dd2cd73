"""Column expressions for the supported value formats. All run natively in the JVM."""
