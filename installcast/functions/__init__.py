"""Column expressions. All use native Spark SQL functions, so they benefit from code generation."""
