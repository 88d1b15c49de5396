"""Column functions: JVM-side expressions for text, numbers and time."""
