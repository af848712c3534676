"""Column expressions (JVM-side) and the single Arrow UDF for HTML metadata."""
