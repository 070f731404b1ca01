"""Column expressions composed of Spark built-in functions, so they run inside the JVM."""
