"""Column-level helpers. All are built-in Spark expressions; none is a Python UDF."""
