"""Column expressions evaluated entirely in the JVM, without Python UDFs."""
