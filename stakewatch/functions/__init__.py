"""Column expressions for money, time, statistics and text parsing. All run natively in the JVM."""
