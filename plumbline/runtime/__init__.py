"""Common Spark runtime utilities: session settings, shared storage and intermediate tables."""
