"""Column expressions shared by the operators. All of them are built-in Spark expressions (JVM side)."""
