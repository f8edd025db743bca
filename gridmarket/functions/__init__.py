"""Column expressions for market time, strict text parsing and statistics. All of them run natively in the JVM."""
