"""Row-level expressions, built as Spark SQL strings so that they compose and run in the JVM."""
