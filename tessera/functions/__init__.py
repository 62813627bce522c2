"""Column-expression helpers: everything here stays inside Spark's generated code."""
