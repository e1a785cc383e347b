"""Column expressions. Every function here maps Columns to a Column and runs in the JVM."""
