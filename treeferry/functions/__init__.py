"""Column expressions for object keys, globs, provenance metadata and text parsing. All run in the JVM."""
