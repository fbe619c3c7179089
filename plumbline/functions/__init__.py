"""Column expressions for numbers, text and weeks. All run in the JVM and none can raise."""
