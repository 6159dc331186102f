"""Column expressions. All use Spark's built-in functions and run in the JVM."""
